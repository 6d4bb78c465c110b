WITH codes (attribute_name, source_code) AS (
    SELECT 'pol_tx_typ', pol_tx_typ FROM pol_ver
    UNION ALL SELECT 'item_ins_typ', item_ins_typ FROM pol_item_ins
    UNION ALL SELECT 'rec_max_speed_unit', rec_max_speed_unit FROM ii_rec
    UNION ALL SELECT 'rec_len_unit', rec_len_unit FROM ii_rec
),
in_use AS (SELECT *, count(*) AS staged_rows FROM codes WHERE source_code IS NOT NULL GROUP BY ALL),
entries AS (FROM intg_record WHERE entity = 'reference_cross_walk' AND source_system_code = 'GIS')
SELECT attribute_name, source_code, staged_rows,
    CASE count(DISTINCT e.target_code) WHEN 1 THEN min(e.target_code) END AS target_code,
    CASE count(DISTINCT e.target_code)
        WHEN 0 THEN 'unmapped' WHEN 1 THEN 'mapped' ELSE 'ambiguous'
    END AS mapping_status
FROM in_use LEFT JOIN entries e USING (attribute_name, source_code)
GROUP BY 1, 2, 3
