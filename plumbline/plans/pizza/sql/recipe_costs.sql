SELECT pizza_type_id, sum(quantity_used * unit_cost) AS recipe_cost
FROM {{recipe_lines}}
GROUP BY ALL
