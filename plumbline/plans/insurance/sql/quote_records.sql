-- The source system's quote headers and lines, with their keys named as in staging.
SELECT entity, quote_policy_number AS pol_no, policy_version_date AS pol_ver_dt,
    quote_coverable_id AS pol_item_ins_no
FROM intg_record
WHERE source_system_code = 'GIS'
