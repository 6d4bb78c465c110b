WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY pol_ver_dt, pol_item_ins_no) AS sends
    FROM (SELECT DISTINCT * FROM pol_item_ins)
    QUALIFY row_number() OVER (
        PARTITION BY pol_ver_dt, pol_item_ins_no
        ORDER BY audit_stage_insert_time DESC NULLS LAST, pol_no NULLS FIRST,
            pol_ver_planloc_no NULLS FIRST, sch_no NULLS FIRST, sch_seq_no NULLS FIRST,
            item_ins_typ NULLS FIRST, pol_item_desc1 NULLS FIRST, pol_item_desc2 NULLS FIRST,
            pol_item_desc3 NULLS FIRST, pol_item_desc4 NULLS FIRST, appraisal_dt NULLS FIRST
    ) = 1
)
SELECT pol_ver_dt, pol_item_ins_no,
    a.audit_stage_insert_time AS first_loaded,
    z.audit_stage_insert_time AS last_loaded,
    concat_ws(',',
        if(a.pol_no IS DISTINCT FROM z.pol_no, 'pol_no', NULL),
        if(a.pol_ver_planloc_no IS DISTINCT FROM z.pol_ver_planloc_no, 'pol_ver_planloc_no', NULL),
        if(a.sch_no IS DISTINCT FROM z.sch_no, 'sch_no', NULL),
        if(a.sch_seq_no IS DISTINCT FROM z.sch_seq_no, 'sch_seq_no', NULL),
        if(a.item_ins_typ IS DISTINCT FROM z.item_ins_typ, 'item_ins_typ', NULL),
        if(a.pol_item_desc1 IS DISTINCT FROM z.pol_item_desc1, 'pol_item_desc1', NULL),
        if(a.pol_item_desc2 IS DISTINCT FROM z.pol_item_desc2, 'pol_item_desc2', NULL),
        if(a.pol_item_desc3 IS DISTINCT FROM z.pol_item_desc3, 'pol_item_desc3', NULL),
        if(a.pol_item_desc4 IS DISTINCT FROM z.pol_item_desc4, 'pol_item_desc4', NULL),
        if(a.appraisal_dt IS DISTINCT FROM z.appraisal_dt, 'appraisal_dt', NULL)
    ) AS changed_columns,
    sends
FROM {{earliest_items}} a JOIN latest z USING (pol_ver_dt, pol_item_ins_no)
WHERE changed_columns <> ''
