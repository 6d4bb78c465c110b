-- The rows of the five tables that are deduplicated, with the second part of their record key.
SELECT 'pol_ver_planloc' AS table_name, pol_no, pol_ver_dt, planloc_no::VARCHAR AS record_no,
    audit_stage_insert_time
FROM pol_ver_planloc
UNION ALL
SELECT 'pol_item_ins', pol_no, pol_ver_dt, pol_item_ins_no::VARCHAR, audit_stage_insert_time
FROM pol_item_ins
UNION ALL
SELECT 'pol_cov_coding', pol_no, pol_ver_dt, pol_cov_no, audit_stage_insert_time FROM pol_cov_coding
UNION ALL
SELECT 'pol_cov_amts', pol_no, pol_ver_dt, pol_cov_no, audit_stage_insert_time FROM pol_cov_amts
UNION ALL
SELECT 'ii_rec', pol_no, pol_ver_dt, rec_serial_no, audit_stage_insert_time FROM ii_rec
