WITH checked (entity, column_name, is_whole) AS (
    VALUES ('ingredient', 'unit_cost', false), ('pizza_type', 'base_price', false),
        ('pizza_recipe', 'quantity_used', false), ('production_batch', 'quantity_produced', true),
        ('production_batch', 'labor_cost', false), ('production_batch', 'energy_cost', false),
        ('pizza_sales', 'quantity_sold', true), ('pizza_sales', 'sale_price', false)
),
cells AS (
    FROM (
        SELECT entity, row_id, COLUMNS('_cost$|_price$|^quantity_')::DECIMAL(23, 4)
        FROM {{pizza_rows}}
    )
    UNPIVOT (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (entity, row_id))))
)
SELECT entity, row_id, column_name, bad_value
FROM cells JOIN checked USING (entity, column_name)
WHERE if(is_whole, bad_value NOT BETWEEN -2147483648 AND 2147483647, abs(bad_value) >= 99999999.995)
