WITH lags AS (
    SELECT table_name, date_trunc('month', pol_ver_dt)::DATE AS version_month,
        floor((epoch_us(audit_stage_insert_time) - epoch_us(pol_ver_dt)) * 0.000001)::BIGINT AS lag
    FROM (
        FROM {{staged_records}}
        UNION ALL BY NAME
        SELECT 'pol_ver' AS table_name, * FROM pol_ver
    )
    WHERE pol_ver_dt IS NOT NULL AND audit_stage_insert_time IS NOT NULL
)
SELECT table_name, version_month,
    count(*) AS row_count,
    count(*) FILTER (lag > 172800) AS late_rows,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS median_lag,
    list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag,
    max(lag) AS max_lag
FROM lags
GROUP BY 1, 2
