WITH items AS MATERIALIZED (SELECT *, row_number() OVER () AS item_row FROM pol_item_ins),
quotes AS {{quote_records}},
pairs (join_name, item_row) AS (
    SELECT 'pol_ver', item_row FROM items JOIN pol_ver USING (pol_no, pol_ver_dt)
    UNION ALL
    SELECT 'pol_ver_planloc', item_row
    FROM items JOIN pol_ver_planloc USING (pol_no, pol_ver_dt, pol_ver_planloc_no)
    UNION ALL
    SELECT 'pol_cov_coding', item_row
    FROM items JOIN pol_cov_coding USING (pol_no, pol_ver_dt, pol_item_ins_no)
    UNION ALL
    SELECT 'pol_cov_amts', item_row
    FROM items JOIN pol_cov_amts USING (pol_no, pol_ver_dt, pol_item_ins_no)
    UNION ALL
    SELECT 'ii_rec', item_row FROM items JOIN ii_rec USING (pol_no, pol_ver_dt, pol_item_ins_no)
    UNION ALL
    SELECT entity, item_row FROM items JOIN quotes USING (pol_no, pol_ver_dt)
    WHERE entity = 'quote_header'
    UNION ALL
    SELECT entity, item_row FROM items JOIN quotes USING (pol_no, pol_ver_dt, pol_item_ins_no)
    WHERE entity = 'quote_line'
),
matched AS (SELECT join_name, count(*) AS matches FROM pairs GROUP BY join_name, item_row),
joins (join_name) AS (
    VALUES ('pol_ver'), ('pol_ver_planloc'), ('pol_cov_coding'), ('pol_cov_amts'), ('ii_rec'),
        ('quote_header'), ('quote_line')
)
SELECT join_name,
    (SELECT count(*) FROM items) AS left_rows,
    (SELECT count(*) FROM items) - count(matches) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    coalesce(sum(matches), 0)::BIGINT AS joined_rows,
    coalesce(max(matches), 0) AS max_matches
FROM joins LEFT JOIN matched USING (join_name)
GROUP BY join_name
