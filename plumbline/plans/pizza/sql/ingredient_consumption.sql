WITH accepted AS {{accepted_pizza_rows}}
SELECT l.ingredient_id, date_trunc('week', b.batch_date)::DATE AS week_start,
    l.ingredient_name, l.unit,
    sum(b.quantity_produced * l.quantity_used) AS quantity_consumed,
    sum(b.quantity_produced * l.quantity_used * l.unit_cost) AS consumed_cost,
    count(DISTINCT b.id) AS batch_count
FROM accepted b JOIN {{recipe_lines}} l USING (pizza_type_id)
WHERE b.entity = 'production_batch'
GROUP BY ALL
