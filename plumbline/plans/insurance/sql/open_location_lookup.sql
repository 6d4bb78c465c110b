SELECT l.pol_ver_dt, l.planloc_no, l.pol_no, l.loc_no,
    count(*) FILTER (r.record_expiry_date::DATE = DATE '9999-12-31') AS open_records,
    count(r.entity) - open_records AS closed_records,
    if(open_records > 0, '1', '0') AS has_open_record
FROM {{earliest_locations}} l
LEFT JOIN intg_record r
    ON r.entity = 'geographical_location' AND r.source_system_code = 'GIS'
    AND r.geographical_location_id = l.loc_no
GROUP BY 1, 2, 3, 4
