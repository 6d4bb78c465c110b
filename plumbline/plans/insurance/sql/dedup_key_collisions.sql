SELECT table_name, pol_ver_dt, record_no,
    count(DISTINCT pol_no) AS policy_count,
    min(pol_no) AS first_pol_no,
    max(pol_no) AS last_pol_no,
    count(*) AS row_count
FROM {{staged_records}}
WHERE pol_ver_dt >= TIMESTAMP '2024-03-15'
GROUP BY ALL
HAVING policy_count > 1
