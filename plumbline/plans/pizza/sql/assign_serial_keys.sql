SELECT entity,
    if(entity = 'production_batch', id, batch_id) AS batch_id,
    if(entity = 'pizza_sales', id, sale_id) AS sale_id,
    pizza_type_id, batch_date, quantity_produced, labor_cost, energy_cost,
    sale_date, quantity_sold, sale_price, key_assigned
FROM {{identified_pizza_rows}}
WHERE entity IN ('production_batch', 'pizza_sales')
