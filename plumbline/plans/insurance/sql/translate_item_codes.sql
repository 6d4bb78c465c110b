SELECT i.pol_ver_dt, i.pol_item_ins_no, i.pol_no, i.item_ins_typ,
    CASE count(DISTINCT x.target_code) WHEN 1 THEN min(x.target_code) END AS target_code,
    CASE count(DISTINCT x.target_code)
        WHEN 0 THEN 'unmapped' WHEN 1 THEN 'mapped' ELSE 'ambiguous'
    END AS mapping_status
FROM {{earliest_items}} i
LEFT JOIN intg_record x
    ON x.entity = 'reference_cross_walk' AND x.source_system_code = 'GIS'
    AND x.attribute_name = 'item_ins_typ' AND x.source_code = i.item_ins_typ
GROUP BY 1, 2, 3, 4
