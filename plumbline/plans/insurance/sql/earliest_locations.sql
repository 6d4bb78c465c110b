SELECT *
FROM pol_ver_planloc
WHERE pol_ver_dt >= TIMESTAMP '2024-03-15'
QUALIFY row_number() OVER (
    PARTITION BY pol_ver_dt, planloc_no
    ORDER BY audit_stage_insert_time NULLS FIRST, pol_no NULLS FIRST,
        pol_ver_planloc_no NULLS FIRST, loc_no NULLS FIRST
) = 1
