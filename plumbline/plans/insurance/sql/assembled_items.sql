-- The scheduled items from the enclosing statement's items, locations, codings, amounts, units.
WITH numbers AS {{whole_numbers}}
SELECT DISTINCT
    i.pol_item_ins_no AS quote_line_scheduled_item_unique_key,
    strftime(h.policy_transaction_effective_date, '%Y%m%d')::BIGINT
        AS policy_transaction_effective_date,
    h.record_expiry_date AS policy_transaction_expiry_date,
    left(i.pol_no, 256) AS quote_policy_number,
    i.pol_ver_dt AS record_effective_date,
    left(c.pol_cov_no, 100) AS quote_line_coverage_id,
    left(l.loc_no, 256) AS address_id,
    left(i.pol_ver_planloc_no, 100) AS location_id,
    NULL::VARCHAR AS coverable_type_id,
    i.sch_no AS schedule_number,
    i.sch_seq_no AS schedule_sequence_number,
    left(i.item_ins_typ, 255) AS schedule_item_type_source_code,
    a.cov_amt AS limit_amount,
    NULL::VARCHAR AS limit_source_code,
    left(a.deduct_amt, 255) AS deductible_source_code,
    left(i.pol_item_desc1, 256) AS schedule_item_description1,
    left(i.pol_item_desc2, 256) AS schedule_item_description2,
    left(i.pol_item_desc3, 256) AS schedule_item_description3,
    left(i.pol_item_desc4, 256) AS schedule_item_description4,
    (SELECT number FROM numbers WHERE typed = u.rec_yr) AS make_year_number,
    left(u.rec_yr, 256) AS make_name,
    left(u.rec_model, 256) AS model_name,
    i.appraisal_dt::TIMESTAMP AS appraised_date,
    NULL::VARCHAR AS additional_interest_name,
    (SELECT number FROM numbers WHERE typed = u.rec_hp) AS horsepower_number,
    (SELECT number FROM numbers WHERE typed = u.rec_max_speed) AS maximum_speed_number,
    left(u.rec_max_speed_unit, 255) AS maximum_speed_unit_source_code,
    (SELECT number FROM numbers WHERE typed = u.rec_len) AS length_number,
    (SELECT number FROM numbers WHERE typed = u.rec_engine_cc) AS engine_number,
    left(coalesce(u.rec_hp, u.rec_engine_cc), 255) AS engine_unit_source_code,
    NULL::VARCHAR AS schedule_item_address,
    NULL::VARCHAR AS schedule_item_postal_code,
    NULL::VARCHAR AS form_source_code,
    NULL::VARCHAR AS occupancy_source_code,
    left(u.rec_inboard_ind, 100) AS recreational_inboard_indicator,
    NULL::VARCHAR AS condition_id,
    NULL::VARCHAR AS exclusion_id_id,
    NULL::VARCHAR AS named_insured_id,
    left(u.rec_len_unit, 255) AS recreational_length_unit_source_code,
    left(u.rec_cooking_fac_ind, 100) AS recreational_cooking_facility_indicator,
    left(u.rec_engine_cc, 100) AS recreational_engine_cc_number,
    NULL::BIGINT AS quote_insured_party_surrogate_key,
    'GIS' AS source_system_code,
    if(h.record_expiry_date::DATE = DATE '9999-12-31', '1', '0') AS audit_is_active_record,
    '0' AS audit_is_delete_record,
    NULL::TIMESTAMP AS last_valid_quote_date,
    '-1' AS quote_version_id,
    NULL::VARCHAR AS quote_owning_coverable_id,
    NULL::VARCHAR AS policy_line_scheduled_item_id,
    NULL::BIGINT AS policy_line_scheduled_item_surrogate_key
FROM items i
JOIN intg_record h
    ON h.entity = 'quote_header' AND h.source_system_code = 'GIS'
    AND h.quote_policy_number = i.pol_no AND h.policy_version_date = i.pol_ver_dt
LEFT JOIN locations l USING (pol_no, pol_ver_dt, pol_ver_planloc_no)
LEFT JOIN codings c USING (pol_no, pol_ver_dt, pol_item_ins_no)
LEFT JOIN amounts a USING (pol_no, pol_ver_dt, pol_item_ins_no, pol_cov_no)
LEFT JOIN units u USING (pol_no, pol_ver_dt, pol_item_ins_no)
WHERE i.sch_no > 0
    AND EXISTS (FROM pol_ver v WHERE v.pol_no = i.pol_no AND v.pol_ver_dt = i.pol_ver_dt)
    AND EXISTS (
        FROM intg_record q
        WHERE q.entity = 'quote_line' AND q.source_system_code = 'GIS'
            AND q.quote_policy_number = i.pol_no AND q.policy_version_date = i.pol_ver_dt
            AND q.quote_coverable_id = i.pol_item_ins_no
    )
