WITH keys AS (
    SELECT side, quote_line_scheduled_item_unique_key, policy_transaction_effective_date,
        record_effective_date
    FROM {{both_sides}}
)
FROM keys
EXCEPT ALL
FROM keys WHERE COLUMNS(*) IS NOT NULL
