-- The amounts row that counts for each coverage and load time.
SELECT *
FROM pol_cov_amts
WHERE pol_ver_dt IS NOT NULL AND pol_cov_no IS NOT NULL AND audit_stage_insert_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pol_ver_dt, pol_cov_no, audit_stage_insert_time
    ORDER BY pol_no NULLS FIRST, pol_item_ins_no NULLS FIRST, cov_amt NULLS FIRST,
        deduct_amt NULLS FIRST
) = 1
