WITH accepted AS {{accepted_pizza_rows}}
SELECT id AS batch_id, pizza_type_id, batch_date, quantity_produced,
    (quantity_produced * recipe_cost)::DECIMAL(38, 4) AS ingredient_cost,
    (ingredient_cost + coalesce(labor_cost, 0) + coalesce(energy_cost, 0))::DECIMAL(38, 4)
        AS total_cost,
    if(quantity_produced > 0, total_cost::DOUBLE / quantity_produced, NULL) AS cost_per_pizza
FROM accepted LEFT JOIN {{recipe_costs}} USING (pizza_type_id)
WHERE entity = 'production_batch'
