SELECT *
FROM pol_cov_coding
WHERE pol_ver_dt >= TIMESTAMP '2024-03-15'
QUALIFY row_number() OVER (
    PARTITION BY pol_ver_dt, pol_cov_no
    ORDER BY audit_stage_insert_time DESC NULLS LAST, pol_no NULLS FIRST,
        pol_item_ins_no NULLS FIRST
) = 1
