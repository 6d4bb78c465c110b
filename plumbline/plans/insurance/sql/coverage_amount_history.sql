WITH starts AS (
    SELECT *
    FROM {{amount_moments}}
    WINDOW w AS (PARTITION BY pol_ver_dt, pol_cov_no ORDER BY audit_stage_insert_time)
    QUALIFY row_number() OVER w = 1
        OR cov_amt IS DISTINCT FROM lag(cov_amt) OVER w
        OR deduct_amt IS DISTINCT FROM lag(deduct_amt) OVER w
)
SELECT pol_ver_dt, pol_cov_no,
    (row_number() OVER w)::INTEGER AS period_no,
    cov_amt, deduct_amt,
    audit_stage_insert_time AS valid_from,
    lead(audit_stage_insert_time, 1, TIMESTAMP '9999-12-31') OVER w AS record_expiry_date,
    if(lead(audit_stage_insert_time) OVER w IS NULL, '1', '0') AS audit_is_active_record
FROM starts
WINDOW w AS (PARTITION BY pol_ver_dt, pol_cov_no ORDER BY audit_stage_insert_time)
