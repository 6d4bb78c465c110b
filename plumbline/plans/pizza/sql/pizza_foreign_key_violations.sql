WITH offered AS {{pizza_rows}},
named AS (
    SELECT entity, row_id, 'pizza_type' AS parent, pizza_type_id AS missing_id
    FROM offered
    WHERE entity IN ('pizza_recipe', 'production_batch', 'pizza_sales')
    UNION ALL
    SELECT entity, row_id, 'ingredient', ingredient_id FROM offered WHERE entity = 'pizza_recipe'
)
SELECT entity, row_id, parent || '_id' AS column_name, missing_id
FROM named
WHERE missing_id IS NOT NULL
    AND NOT EXISTS (FROM offered p WHERE p.entity = parent AND p.row_id = missing_id)
