WITH required (entity, column_name) AS (
    VALUES ('ingredient', 'ingredient_name'), ('ingredient', 'unit_cost'), ('ingredient', 'unit'),
        ('pizza_type', 'pizza_name'), ('pizza_type', 'base_price'),
        ('pizza_recipe', 'quantity_used'),
        ('production_batch', 'batch_date'), ('production_batch', 'quantity_produced'),
        ('pizza_sales', 'sale_date'), ('pizza_sales', 'quantity_sold')
),
cells AS (
    FROM (SELECT entity, COLUMNS(* EXCLUDE (entity)) IS NULL FROM {{pizza_rows}})
    UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (entity))))
)
SELECT entity, column_name, count(is_null) AS row_count, count(*) FILTER (is_null) AS null_count
FROM required LEFT JOIN cells USING (entity, column_name)
GROUP BY ALL
