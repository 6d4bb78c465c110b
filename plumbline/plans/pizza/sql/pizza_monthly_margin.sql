WITH accepted AS {{accepted_pizza_rows}},
events AS (
    SELECT pizza_type_id, sale_date AS day, quantity_sold, sale_price
    FROM accepted WHERE entity = 'pizza_sales'
    UNION ALL BY NAME
    SELECT pizza_type_id, batch_date AS day, quantity_produced, labor_cost, energy_cost
    FROM accepted WHERE entity = 'production_batch'
),
types AS (
    SELECT id AS pizza_type_id, pizza_name, base_price FROM accepted WHERE entity = 'pizza_type'
)
SELECT pizza_type_id, date_trunc('month', day)::DATE AS activity_month, pizza_name,
    coalesce(sum(quantity_sold), 0)::BIGINT AS units_sold,
    coalesce(sum(quantity_produced), 0)::BIGINT AS units_produced,
    coalesce(sum(quantity_sold * coalesce(sale_price, base_price)), 0) AS revenue,
    coalesce(sum(quantity_produced * recipe_cost), 0) AS ingredient_cost,
    coalesce(sum(labor_cost), 0) + coalesce(sum(energy_cost), 0) AS conversion_cost,
    (revenue - conversion_cost)::DECIMAL(38, 4) - ingredient_cost AS margin
FROM events JOIN types USING (pizza_type_id) LEFT JOIN {{recipe_costs}} USING (pizza_type_id)
GROUP BY 1, 2, 3
