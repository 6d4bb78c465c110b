WITH limits (entity, column_name, max_length) AS (
    VALUES ('ingredient', 'ingredient_name', 100), ('ingredient', 'unit', 10),
        ('pizza_type', 'pizza_name', 100), ('pizza_type', 'pizza_size', 20),
        ('pizza_type', 'category', 50)
),
cells AS (
    FROM {{pizza_rows}}
    UNPIVOT (cell FOR column_name IN (ingredient_name, unit, pizza_name, pizza_size, category))
)
SELECT entity, row_id, column_name, max_length, length(cell)::INTEGER AS actual_length
FROM cells JOIN limits USING (entity, column_name)
WHERE length(cell) > max_length
