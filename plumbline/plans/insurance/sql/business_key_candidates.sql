WITH keys AS (
    SELECT count(*) AS key_rows, grouping(
        policy_transaction_effective_date, record_effective_date, quote_line_coverage_id, model_name
    ) AS left_out
    FROM (SELECT DISTINCT * FROM {{snapshot_delivered_items}})
    GROUP BY quote_line_scheduled_item_unique_key, CUBE (
        policy_transaction_effective_date, record_effective_date, quote_line_coverage_id, model_name
    )
)
SELECT concat_ws(',',
        'quote_line_scheduled_item_unique_key',
        if(left_out & 8 = 0, 'policy_transaction_effective_date', NULL),
        if(left_out & 4 = 0, 'record_effective_date', NULL),
        if(left_out & 2 = 0, 'quote_line_coverage_id', NULL),
        if(left_out & 1 = 0, 'model_name', NULL)
    ) AS key_columns,
    count(key_rows) AS distinct_keys,
    count(*) FILTER (key_rows > 1) AS repeated_keys,
    coalesce(sum(key_rows - 1), 0)::BIGINT AS surplus_rows,
    surplus_rows = 0 AS is_unique
FROM range(16) AS candidates (left_out) LEFT JOIN keys USING (left_out)
GROUP BY left_out
