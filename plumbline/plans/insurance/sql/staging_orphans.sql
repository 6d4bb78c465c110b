WITH orphans AS (
    SELECT 'item_version' AS relation_name, pol_no, pol_ver_dt
    FROM pol_item_ins ANTI JOIN pol_ver USING (pol_no, pol_ver_dt)
    UNION ALL
    SELECT 'item_location', pol_no, pol_ver_dt
    FROM pol_item_ins ANTI JOIN pol_ver_planloc USING (pol_no, pol_ver_dt, pol_ver_planloc_no)
    WHERE pol_ver_planloc_no IS NOT NULL
    UNION ALL
    SELECT 'coding_item', pol_no, pol_ver_dt
    FROM pol_cov_coding ANTI JOIN pol_item_ins USING (pol_no, pol_ver_dt, pol_item_ins_no)
    WHERE pol_item_ins_no IS NOT NULL
    UNION ALL
    SELECT 'unit_item', pol_no, pol_ver_dt
    FROM ii_rec ANTI JOIN pol_item_ins USING (pol_no, pol_ver_dt, pol_item_ins_no)
    WHERE pol_item_ins_no IS NOT NULL
    UNION ALL
    SELECT 'amount_coding', pol_no, pol_ver_dt
    FROM pol_cov_amts
    ANTI JOIN pol_cov_coding USING (pol_no, pol_ver_dt, pol_item_ins_no, pol_cov_no)
    WHERE pol_item_ins_no IS NOT NULL AND pol_cov_no IS NOT NULL
)
SELECT *, count(*) AS orphan_rows
FROM orphans
WHERE pol_no IS NOT NULL AND pol_ver_dt IS NOT NULL
GROUP BY ALL
