-- The rows of all five tables as they are stored; `id` is the row's own.
SELECT entity, id, pizza_type_id, ingredient_id, ingredient_name, unit, pizza_name, pizza_size,
    category, batch_date, sale_date,
    TRY_CAST(COLUMNS('^quantity_(produced|sold)$') AS INTEGER),
    TRY_CAST(round(COLUMNS('_cost$|_price$|^quantity_used$'), 2) AS DECIMAL(19, 2))
FROM {{screened_pizza_rows}}
WHERE reason IS NULL
