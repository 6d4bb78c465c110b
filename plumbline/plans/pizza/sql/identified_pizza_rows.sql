-- The distinct raw rows with their number of copies, and with missing ids assigned.
SELECT * EXCLUDE (row_id), row_id IS NULL AS key_assigned, coalesce(
    row_id,
    coalesce(max(row_id) OVER (PARTITION BY entity), 0) + row_number() OVER (
        PARTITION BY entity, row_id
        ORDER BY recipe_id NULLS FIRST, batch_id NULLS FIRST, sale_id NULLS FIRST,
            pizza_type_id NULLS FIRST, ingredient_id NULLS FIRST, ingredient_name NULLS FIRST,
            unit_cost NULLS FIRST, unit NULLS FIRST, pizza_name NULLS FIRST,
            base_price NULLS FIRST, pizza_size NULLS FIRST, category NULLS FIRST,
            quantity_used NULLS FIRST, batch_date NULLS FIRST, quantity_produced NULLS FIRST,
            labor_cost NULLS FIRST, energy_cost NULLS FIRST, sale_date NULLS FIRST,
            quantity_sold NULLS FIRST, sale_price NULLS FIRST
    )
) AS id
FROM (SELECT *, count(*) AS copies FROM {{pizza_rows}} GROUP BY ALL)
