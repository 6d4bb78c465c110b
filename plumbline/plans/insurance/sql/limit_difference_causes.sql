WITH wrong AS (
    SELECT quote_line_scheduled_item_unique_key, record_effective_date, quote_line_coverage_id,
        TRY_CAST(qa_value AS DECIMAL(15, 2)) AS qa_limit,
        TRY_CAST(dev_value AS DECIMAL(15, 2)) AS dev_limit
    FROM {{reconcile_cell_differences}}
    WHERE column_name = 'limit_amount'
)
SELECT *, CASE
    WHEN dev_limit IS NULL THEN 'missing'
    WHEN EXISTS (
        FROM pol_cov_amts
        WHERE pol_ver_dt = record_effective_date AND left(pol_cov_no, 100) = quote_line_coverage_id
            AND cov_amt = dev_limit
    ) THEN 'other_send'
    WHEN dev_limit % 1 = 0 AND abs(dev_limit - qa_limit) < 1 THEN 'rounded'
    ELSE 'unexplained'
END AS cause
FROM wrong
