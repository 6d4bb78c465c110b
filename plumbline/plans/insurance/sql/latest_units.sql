SELECT *
FROM ii_rec
WHERE pol_ver_dt >= TIMESTAMP '2024-03-15'
QUALIFY row_number() OVER (
    PARTITION BY pol_ver_dt, rec_serial_no
    ORDER BY audit_stage_insert_time DESC NULLS LAST, pol_no NULLS FIRST,
        pol_item_ins_no NULLS FIRST, rec_yr NULLS FIRST, rec_model NULLS FIRST,
        rec_hp NULLS FIRST, rec_max_speed NULLS FIRST, rec_max_speed_unit NULLS FIRST,
        rec_len NULLS FIRST, rec_len_unit NULLS FIRST, rec_engine_cc NULLS FIRST,
        rec_inboard_ind NULLS FIRST, rec_cooking_fac_ind NULLS FIRST
) = 1
