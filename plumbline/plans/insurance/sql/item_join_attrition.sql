WITH quotes AS {{quote_records}}
SELECT pol_ver_dt, pol_item_ins_no, pol_no, CASE
    WHEN sch_no IS NULL OR sch_no <= 0 THEN 'not_scheduled'
    WHEN NOT EXISTS (
        FROM pol_ver v WHERE v.pol_no = i.pol_no AND v.pol_ver_dt = i.pol_ver_dt
    ) THEN 'no_version'
    WHEN NOT EXISTS (
        FROM quotes q
        WHERE entity = 'quote_header' AND q.pol_no = i.pol_no AND q.pol_ver_dt = i.pol_ver_dt
    ) THEN 'no_header'
    WHEN NOT EXISTS (
        FROM quotes q
        WHERE entity = 'quote_line' AND q.pol_no = i.pol_no AND q.pol_ver_dt = i.pol_ver_dt
            AND q.pol_item_ins_no = i.pol_item_ins_no
    ) THEN 'no_line'
    ELSE 'built'
END AS outcome
FROM {{earliest_items}} i
