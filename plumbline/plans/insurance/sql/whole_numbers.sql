-- Every typed-in unit number that converts, with its value.
SELECT DISTINCT typed, TRY_CAST(trim(typed, ' ') AS INTEGER) AS number
FROM (SELECT unnest([rec_yr, rec_hp, rec_max_speed, rec_len, rec_engine_cc]) AS typed FROM ii_rec)
WHERE regexp_full_match(typed, ' *[+-]?[0-9]+ *')
    AND TRY_CAST(trim(typed, ' ') AS INTEGER) IS NOT NULL
