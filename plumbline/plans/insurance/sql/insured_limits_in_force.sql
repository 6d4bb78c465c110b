WITH coverages AS (
    SELECT quote_line_scheduled_item_unique_key, record_effective_date, quote_line_coverage_id,
        limit_amount, quote_policy_number, schedule_item_type_source_code,
        max(policy_transaction_expiry_date) AS expiry
    FROM {{build_schedule_items}}
    WHERE quote_line_coverage_id IS NOT NULL
    GROUP BY ALL
)
SELECT midnight::DATE AS as_of_date,
    schedule_item_type_source_code AS item_type,
    count(DISTINCT quote_policy_number) AS policies,
    count(*) AS coverages,
    coalesce(sum(limit_amount), 0)::DECIMAL(38, 2) AS total_limit
FROM coverages
JOIN generate_series(TIMESTAMP '2024-03-15', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) days (midnight)
    ON midnight >= record_effective_date AND midnight < expiry
GROUP BY ALL
