-- The raw rows that belong to one of the five tables, with that table's id as row_id.
SELECT *, CASE entity
    WHEN 'ingredient' THEN ingredient_id WHEN 'pizza_type' THEN pizza_type_id ELSE recipe_id
END AS row_id
FROM pizza_master
WHERE entity IN ('ingredient', 'pizza_type', 'pizza_recipe')
UNION ALL BY NAME
SELECT *, if(entity = 'production_batch', batch_id, sale_id) AS row_id
FROM pizza_activity
WHERE entity IN ('production_batch', 'pizza_sales')
