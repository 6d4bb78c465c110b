WITH staged AS {{staged_records}},
kept (table_name, rows_kept, policies_kept) AS (
    SELECT 'pol_ver_planloc', count(*), count(DISTINCT pol_no) FROM {{earliest_locations}}
    UNION ALL SELECT 'pol_item_ins', count(*), count(DISTINCT pol_no) FROM {{earliest_items}}
    UNION ALL SELECT 'pol_cov_coding', count(*), count(DISTINCT pol_no) FROM {{latest_codings}}
    UNION ALL
    SELECT 'pol_cov_amts', count(*), count(DISTINCT pol_no) FROM {{latest_coverage_amounts}}
    UNION ALL SELECT 'ii_rec', count(*), count(DISTINCT pol_no) FROM {{latest_units}}
)
SELECT kept.table_name,
    count(staged.table_name) AS rows_read,
    count(*) FILTER (pol_ver_dt >= TIMESTAMP '2024-03-15') AS rows_in_window,
    rows_kept,
    policies_kept
FROM kept LEFT JOIN staged ON staged.table_name = kept.table_name
GROUP BY ALL
