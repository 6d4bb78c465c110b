WITH codings AS (
    SELECT pol_no, pol_ver_dt, pol_item_ins_no, pol_cov_no, audit_stage_insert_time AS coding_loaded
    FROM pol_cov_coding
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT c.*, a.audit_stage_insert_time AS amount_loaded, a.cov_amt
FROM codings c
LEFT JOIN pol_cov_amts a
    ON a.pol_no = c.pol_no AND a.pol_ver_dt = c.pol_ver_dt
    AND a.pol_item_ins_no = c.pol_item_ins_no AND a.pol_cov_no = c.pol_cov_no
    AND a.audit_stage_insert_time
        BETWEEN c.coding_loaded - INTERVAL 24 HOURS AND c.coding_loaded + INTERVAL 24 HOURS
