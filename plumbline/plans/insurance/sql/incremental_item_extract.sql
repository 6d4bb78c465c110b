WITH ends (extract_end) AS (
    VALUES (TIMESTAMP '2024-04-01'), (TIMESTAMP '2024-07-01'), (TIMESTAMP '2024-10-01'),
        (TIMESTAMP '2025-01-01'), (TIMESTAMP '2025-04-01')
),
runs AS (
    SELECT extract_end,
        lag(extract_end, 1, TIMESTAMP '2011-01-01') OVER (ORDER BY extract_end) AS extract_start
    FROM ends
)
SELECT extract_end, extract_start,
    count(*) FILTER (audit_stage_insert_time > extract_start) AS rows_extracted,
    count(audit_stage_insert_time) AS rows_in_target
FROM runs
LEFT JOIN pol_item_ins
    ON audit_stage_insert_time > TIMESTAMP '2011-01-01' AND audit_stage_insert_time <= extract_end
GROUP BY ALL
