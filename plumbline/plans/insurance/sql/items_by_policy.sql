-- The scheduled items when the policy is part of every record key.
WITH items AS (
    FROM pol_item_ins
    WHERE pol_ver_dt >= TIMESTAMP '2024-03-15'
    QUALIFY row_number() OVER (
        PARTITION BY pol_no, pol_ver_dt, pol_item_ins_no
        ORDER BY audit_stage_insert_time NULLS FIRST, pol_ver_planloc_no NULLS FIRST,
            sch_no NULLS FIRST, sch_seq_no NULLS FIRST, item_ins_typ NULLS FIRST,
            pol_item_desc1 NULLS FIRST, pol_item_desc2 NULLS FIRST, pol_item_desc3 NULLS FIRST,
            pol_item_desc4 NULLS FIRST, appraisal_dt NULLS FIRST
    ) = 1
),
locations AS (
    FROM pol_ver_planloc
    QUALIFY row_number() OVER (
        PARTITION BY pol_no, pol_ver_dt, planloc_no
        ORDER BY audit_stage_insert_time NULLS FIRST, pol_ver_planloc_no NULLS FIRST,
            loc_no NULLS FIRST
    ) = 1
),
codings AS (
    FROM pol_cov_coding
    QUALIFY row_number() OVER (
        PARTITION BY pol_no, pol_ver_dt, pol_cov_no
        ORDER BY audit_stage_insert_time DESC NULLS LAST, pol_item_ins_no NULLS FIRST
    ) = 1
),
amounts AS (
    FROM pol_cov_amts
    QUALIFY row_number() OVER (
        PARTITION BY pol_no, pol_ver_dt, pol_cov_no
        ORDER BY audit_stage_insert_time DESC NULLS LAST, pol_item_ins_no NULLS FIRST,
            cov_amt NULLS FIRST, deduct_amt NULLS FIRST
    ) = 1
),
units AS (
    FROM ii_rec
    QUALIFY row_number() OVER (
        PARTITION BY pol_no, pol_ver_dt, rec_serial_no
        ORDER BY audit_stage_insert_time DESC NULLS LAST, pol_item_ins_no NULLS FIRST,
            rec_yr NULLS FIRST, rec_model NULLS FIRST, rec_hp NULLS FIRST,
            rec_max_speed NULLS FIRST, rec_max_speed_unit NULLS FIRST, rec_len NULLS FIRST,
            rec_len_unit NULLS FIRST, rec_engine_cc NULLS FIRST, rec_inboard_ind NULLS FIRST,
            rec_cooking_fac_ind NULLS FIRST
    ) = 1
)
SELECT * FROM {{assembled_items}}
