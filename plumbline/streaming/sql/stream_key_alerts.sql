SELECT quote_line_scheduled_item_unique_key, policy_transaction_effective_date,
    record_effective_date,
    count(*) AS row_count,
    quote_line_scheduled_item_unique_key IS NULL OR policy_transaction_effective_date IS NULL
        OR record_effective_date IS NULL AS has_null,
    count(*) > 1 AS is_duplicate
FROM {{snapshot_delivered_items}}
GROUP BY 1, 2, 3
HAVING has_null OR is_duplicate
