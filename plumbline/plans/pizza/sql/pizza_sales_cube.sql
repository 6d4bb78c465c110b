WITH accepted AS {{accepted_pizza_rows}},
sales AS (
    SELECT t.category, t.pizza_size, date_trunc('month', s.sale_date)::DATE AS sale_month,
        s.pizza_type_id, s.quantity_sold, coalesce(s.sale_price, t.base_price, 0) AS price
    FROM accepted s LEFT JOIN accepted t ON t.entity = 'pizza_type' AND t.id = s.pizza_type_id
    WHERE s.entity = 'pizza_sales'
)
SELECT grouping(category, pizza_size, sale_month)::INTEGER AS rolled_up,
    category, pizza_size, sale_month,
    count(*) AS sale_count,
    sum(quantity_sold)::BIGINT AS units_sold,
    sum(quantity_sold * price) AS revenue,
    count(DISTINCT pizza_type_id) AS type_count
FROM sales
GROUP BY CUBE (category, pizza_size, sale_month)
HAVING count(*) > 0
