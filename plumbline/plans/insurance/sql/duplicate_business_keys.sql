SELECT side, quote_line_scheduled_item_unique_key, policy_transaction_effective_date,
    record_effective_date, count(*) AS row_count
FROM {{both_sides}}
GROUP BY ALL
HAVING row_count > 1
