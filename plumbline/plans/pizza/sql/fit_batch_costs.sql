WITH batches AS (
    SELECT pizza_type_id, quantity_produced AS x, labor_cost + energy_cost AS y
    FROM {{accepted_pizza_rows}}
    WHERE entity = 'production_batch' AND pizza_type_id IS NOT NULL AND y IS NOT NULL
)
SELECT pizza_type_id, count(*) AS batch_count,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS fixed_cost,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS variable_cost,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM batches
GROUP BY ALL
