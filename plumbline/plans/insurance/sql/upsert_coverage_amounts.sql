WITH loads AS (
    SELECT pol_ver_dt, pol_cov_no, count(*) AS all_rows,
        count(*) FILTER (audit_stage_insert_time >= TIMESTAMP '2024-10-03') AS new_rows
    FROM pol_cov_amts
    GROUP BY ALL
)
SELECT a.*,
    CASE new_rows WHEN 0 THEN 'unchanged' WHEN all_rows THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM {{latest_coverage_amounts}} a
JOIN loads l ON a.pol_ver_dt = l.pol_ver_dt AND a.pol_cov_no IS NOT DISTINCT FROM l.pol_cov_no
