SELECT quote_line_scheduled_item_unique_key, record_effective_date, dev_rows, CASE
    WHEN quote_line_scheduled_item_unique_key IS NULL OR record_effective_date IS NULL
        THEN 'null_key'
    WHEN record_effective_date < TIMESTAMP '2024-03-15' THEN 'before_start_date'
    ELSE coalesce(outcome, 'not_staged')
END AS cause
FROM {{reconcile_business_keys}}
LEFT JOIN {{item_join_attrition}}
    ON pol_item_ins_no = quote_line_scheduled_item_unique_key AND pol_ver_dt = record_effective_date
WHERE key_status = 'dev_only'
