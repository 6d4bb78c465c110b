SELECT *
FROM pol_item_ins
WHERE pol_ver_dt >= TIMESTAMP '2024-03-15'
QUALIFY row_number() OVER (
    PARTITION BY pol_ver_dt, pol_item_ins_no
    ORDER BY audit_stage_insert_time NULLS FIRST, pol_no NULLS FIRST,
        pol_ver_planloc_no NULLS FIRST, sch_no NULLS FIRST, sch_seq_no NULLS FIRST,
        item_ins_typ NULLS FIRST, pol_item_desc1 NULLS FIRST, pol_item_desc2 NULLS FIRST,
        pol_item_desc3 NULLS FIRST, pol_item_desc4 NULLS FIRST, appraisal_dt NULLS FIRST
) = 1
