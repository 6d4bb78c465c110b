WITH tests (test_name, by_coverage, by_policy) AS (
    VALUES ('intg_quote.Quote_Line', false, false),
        ('by_coverage', true, false),
        ('by_policy', true, true)
),
sides AS (
    SELECT 'QA' AS side, * FROM tests JOIN {{build_schedule_items}} ON NOT by_policy
    UNION ALL
    SELECT 'QA', * FROM tests JOIN {{items_by_policy}} ON by_policy
    UNION ALL
    SELECT 'DEV', * FROM tests, {{snapshot_delivered_items}}
),
distinct_rows AS (
    SELECT * EXCLUDE (side, audit_is_active_record, audit_is_delete_record),
        count(*) FILTER (side = 'QA') AS in_qa,
        count(*) FILTER (side = 'DEV') AS in_dev
    FROM sides
    GROUP BY ALL
),
business_keys AS (
    SELECT test_name,
        sum(in_qa) AS qa_rows,
        sum(in_dev) AS dev_rows,
        count(*) FILTER (in_qa > 0 AND in_dev > 0) AS shared_rows
    FROM distinct_rows
    GROUP BY test_name, quote_line_scheduled_item_unique_key, record_effective_date,
        if(by_coverage, quote_line_coverage_id, NULL), if(by_coverage, model_name, NULL),
        if(by_policy, quote_policy_number, NULL)
),
counts AS (
    SELECT test_name,
        coalesce(sum(qa_rows), 0)::BIGINT AS q,
        coalesce(sum(dev_rows), 0)::BIGINT AS d,
        count(*) FILTER (qa_rows > 0 AND dev_rows > 0) AS k,
        coalesce(sum(shared_rows), 0)::BIGINT AS r,
        count(*) FILTER (qa_rows > 1) AS qa_duplicate_keys,
        count(*) FILTER (dev_rows > 1) AS dev_duplicate_keys
    FROM tests
    LEFT JOIN business_keys USING (test_name)
    GROUP BY test_name
)
SELECT test_name,
    q AS qa_count,
    d AS dev_count,
    if(q = d, 'PASS', 'FAIL') AS step_1_count_validation,
    k AS bk_matched_count,
    q - k AS bk_not_matched_count,
    if(q = k, 'PASS', 'FAIL') AS step_2_bk_validation,
    r AS matched_records,
    q - r AS not_matched_records,
    if(q = r AND d = r, 'PASS', 'FAIL') AS step_3_data_validation,
    qa_duplicate_keys,
    dev_duplicate_keys
FROM counts
