SELECT *
FROM pol_ver
WHERE pol_ver_dt >= TIMESTAMP '2024-03-15'
QUALIFY pol_tx_typ IN ('22', '23', '24') AND row_number() OVER (
    PARTITION BY pol_no, pol_ver_dt
    ORDER BY audit_stage_insert_time DESC NULLS LAST, pol_tx_typ NULLS FIRST
) = 1
