-- The recipe rows that name an ingredient, from the enclosing statement's `accepted`.
SELECT r.pizza_type_id, r.ingredient_id, r.quantity_used, i.ingredient_name, i.unit, i.unit_cost
FROM accepted r JOIN accepted i ON i.entity = 'ingredient' AND i.id = r.ingredient_id
WHERE r.entity = 'pizza_recipe'
