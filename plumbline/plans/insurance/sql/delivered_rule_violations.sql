WITH rules (column_name, rule, bound) AS (
    SELECT unnest([
        'coverable_type_id', 'limit_source_code', 'additional_interest_name',
        'schedule_item_address', 'schedule_item_postal_code', 'form_source_code',
        'occupancy_source_code', 'condition_id', 'exclusion_id_id', 'named_insured_id',
        'quote_insured_party_surrogate_key', 'last_valid_quote_date', 'quote_owning_coverable_id',
        'policy_line_scheduled_item_id', 'policy_line_scheduled_item_surrogate_key'
    ]), 'filled_placeholder', NULL
    UNION ALL SELECT unnest([
        'quote_policy_number', 'address_id', 'schedule_item_description1',
        'schedule_item_description2', 'schedule_item_description3', 'schedule_item_description4',
        'make_name', 'model_name'
    ]), 'too_long', 256
    UNION ALL SELECT unnest([
        'schedule_item_type_source_code', 'deductible_source_code',
        'maximum_speed_unit_source_code', 'engine_unit_source_code',
        'recreational_length_unit_source_code'
    ]), 'too_long', 255
    UNION ALL SELECT unnest([
        'quote_line_coverage_id', 'location_id', 'recreational_inboard_indicator',
        'recreational_cooking_facility_indicator', 'recreational_engine_cc_number'
    ]), 'too_long', 100
    UNION ALL SELECT 'audit_is_delete_record', 'wrong_constant', 0
    UNION ALL SELECT 'quote_version_id', 'wrong_constant', -1
    UNION ALL SELECT 'audit_is_active_record', 'flag_against_expiry', NULL
),
cells AS (
    FROM (
        SELECT COLUMNS(*)::VARCHAR,
            if(policy_transaction_expiry_date::DATE = DATE '9999-12-31', '1', '0') AS is_open
        FROM {{snapshot_delivered_items}}
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_open))))
)
SELECT column_name, rule, count(is_open) FILTER (CASE rule
    WHEN 'filled_placeholder' THEN cell IS NOT NULL
    WHEN 'too_long' THEN length(cell) > bound
    WHEN 'wrong_constant' THEN cell IS DISTINCT FROM bound::VARCHAR
    ELSE cell IS DISTINCT FROM is_open
END) AS violating_rows
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY 1, 2
