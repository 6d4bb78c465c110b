SELECT DISTINCT *
FROM pol_item_ins
WHERE pol_no IS NOT NULL AND pol_ver_dt IS NOT NULL AND pol_item_ins_no IS NOT NULL
