WITH loads AS (
    SELECT DISTINCT pol_ver_dt, pol_cov_no, audit_stage_insert_time AS coding_loaded
    FROM pol_cov_coding
    WHERE pol_ver_dt IS NOT NULL AND pol_cov_no IS NOT NULL AND audit_stage_insert_time IS NOT NULL
)
SELECT c.*, a.audit_stage_insert_time AS amount_loaded, a.cov_amt, a.deduct_amt
FROM loads c
ASOF LEFT JOIN {{amount_moments}} a
    ON c.pol_ver_dt = a.pol_ver_dt AND c.pol_cov_no = a.pol_cov_no
    AND c.coding_loaded >= a.audit_stage_insert_time
