WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY pizza_type_id ORDER BY activity_date) AS day_no
    FROM (
        SELECT pizza_type_id, if(entity = 'pizza_sales', sale_date, batch_date) AS activity_date,
            coalesce(sum(quantity_produced) FILTER (entity = 'production_batch'), 0)::BIGINT
                AS units_produced,
            coalesce(sum(quantity_sold) FILTER (entity = 'pizza_sales'), 0)::BIGINT AS units_sold
        FROM {{accepted_pizza_rows}}
        WHERE entity IN ('production_batch', 'pizza_sales') AND pizza_type_id IS NOT NULL
        GROUP BY ALL
    )
),
balances AS (
    SELECT *, units_produced - units_sold AS balance FROM days WHERE day_no = 1
    UNION ALL
    SELECT d.*, greatest(b.balance, 0) + d.units_produced - d.units_sold
    FROM balances b JOIN days d ON d.pizza_type_id = b.pizza_type_id AND d.day_no = b.day_no + 1
)
SELECT pizza_type_id, activity_date, units_produced, units_sold,
    greatest(balance, 0) AS closing_stock,
    greatest(-balance, 0) AS shortfall
FROM balances
