WITH limits AS (
    SELECT side, limit_amount, date_trunc('month', record_effective_date)::DATE AS version_month,
        schedule_item_type_source_code AS item_type
    FROM {{both_sides}}
)
SELECT CASE grouping(version_month, item_type)
        WHEN 0 THEN 'month_type' WHEN 1 THEN 'month' ELSE 'all'
    END AS total_level,
    version_month,
    item_type,
    count(*) FILTER (side = 'QA') AS qa_rows,
    count(*) FILTER (side = 'DEV') AS dev_rows,
    coalesce(sum(limit_amount) FILTER (side = 'QA'), 0) AS qa_limit,
    coalesce(sum(limit_amount) FILTER (side = 'DEV'), 0) AS dev_limit,
    dev_limit - qa_limit AS limit_difference
FROM limits
GROUP BY ROLLUP (version_month, item_type)
HAVING count(*) > 0
