WITH numbers AS {{whole_numbers}},
units AS (
    SELECT *,
        (SELECT number FROM numbers WHERE typed = rec_yr) AS make_year_number,
        (SELECT number FROM numbers WHERE typed = rec_hp) AS horsepower_number,
        (SELECT number FROM numbers WHERE typed = rec_max_speed) AS maximum_speed_number,
        (SELECT number FROM numbers WHERE typed = rec_len) AS length_number,
        (SELECT number FROM numbers WHERE typed = rec_engine_cc) AS engine_number
    FROM {{latest_units}}
)
SELECT pol_ver_dt, rec_serial_no, pol_no, pol_item_ins_no, make_year_number,
    left(rec_yr, 256) AS make_name,
    left(rec_model, 256) AS model_name,
    horsepower_number, maximum_speed_number, length_number, engine_number,
    left(coalesce(rec_hp, rec_engine_cc), 255) AS engine_unit_source_code,
    (list_count([rec_yr, rec_hp, rec_max_speed, rec_len, rec_engine_cc]) - list_count(
        [make_year_number, horsepower_number, maximum_speed_number, length_number, engine_number]
    ))::INTEGER AS failed_casts
FROM units
