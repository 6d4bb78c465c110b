-- Both values, as text, of every compared column of every pair of rows.
WITH only_rows AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM {{both_sides}})
    QUALIFY count(*) OVER (
        PARTITION BY side, quote_line_scheduled_item_unique_key, record_effective_date,
            quote_line_coverage_id
    ) = 1
),
texts AS (
    SELECT side, quote_line_scheduled_item_unique_key AS item, record_effective_date AS version,
        quote_line_coverage_id AS coverage,
        COLUMNS(* EXCLUDE (
            side, quote_line_scheduled_item_unique_key, record_effective_date,
            quote_line_coverage_id
        ))::VARCHAR
    FROM (
        SELECT * REPLACE (
            strftime(policy_transaction_expiry_date, '%Y-%m-%d %H:%M:%S.%f')
                AS policy_transaction_expiry_date,
            strftime(appraised_date, '%Y-%m-%d %H:%M:%S.%f') AS appraised_date,
            strftime(last_valid_quote_date, '%Y-%m-%d %H:%M:%S.%f') AS last_valid_quote_date
        )
        FROM only_rows
    )
)
SELECT item AS quote_line_scheduled_item_unique_key,
    version AS record_effective_date,
    coverage AS quote_line_coverage_id,
    column_name,
    max(cell) FILTER (side = 'QA') AS qa_value,
    max(cell) FILTER (side = 'DEV') AS dev_value
FROM texts
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, item, version, coverage))))
GROUP BY ALL
HAVING count(*) = 2
