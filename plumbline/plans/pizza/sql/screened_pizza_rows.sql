-- The identified rows with the reason, if any, for which the load rejects them.
WITH checked AS (
    SELECT *, CASE
        WHEN count(*) OVER (PARTITION BY entity, id) > 1 THEN 'duplicate_key'
        WHEN CASE entity
            WHEN 'ingredient' THEN ingredient_name IS NULL OR unit_cost IS NULL OR unit IS NULL
            WHEN 'pizza_type' THEN pizza_name IS NULL OR base_price IS NULL
            WHEN 'pizza_recipe' THEN quantity_used IS NULL
            WHEN 'production_batch' THEN batch_date IS NULL OR quantity_produced IS NULL
            ELSE sale_date IS NULL OR quantity_sold IS NULL
        END THEN 'null_required'
        WHEN CASE entity
            WHEN 'ingredient' THEN length(ingredient_name) > 100 OR length(unit) > 10
            WHEN 'pizza_type'
                THEN length(pizza_name) > 100 OR length(pizza_size) > 20 OR length(category) > 50
        END THEN 'too_long'
        WHEN CASE entity
            WHEN 'ingredient' THEN abs(unit_cost)
            WHEN 'pizza_type' THEN abs(base_price)
            WHEN 'pizza_recipe' THEN abs(quantity_used)
            WHEN 'production_batch' THEN greatest(abs(labor_cost), abs(energy_cost))
            ELSE abs(sale_price)
        END >= 99999999.995 THEN 'out_of_range'
        WHEN CASE entity
            WHEN 'production_batch' THEN quantity_produced WHEN 'pizza_sales' THEN quantity_sold
        END NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
    END AS own_fault
    FROM {{identified_pizza_rows}}
)
SELECT * EXCLUDE (own_fault), coalesce(own_fault, CASE
    WHEN entity NOT IN ('ingredient', 'pizza_type') AND pizza_type_id IS NOT NULL
        AND pizza_type_id NOT IN (
            SELECT id FROM checked WHERE entity = 'pizza_type' AND own_fault IS NULL
        ) THEN 'orphan'
    WHEN entity = 'pizza_recipe' AND ingredient_id IS NOT NULL
        AND ingredient_id NOT IN (
            SELECT id FROM checked WHERE entity = 'ingredient' AND own_fault IS NULL
        ) THEN 'orphan'
END) AS reason
FROM checked
