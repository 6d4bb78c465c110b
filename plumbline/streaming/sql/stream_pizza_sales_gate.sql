WITH sales AS (
    SELECT *, coalesce(
        sale_date IS NOT NULL
        AND quantity_sold BETWEEN -2147483648 AND 2147483647
        AND (sale_price IS NULL OR abs(sale_price) < 99999999.995)
        AND (pizza_type_id IS NULL OR pizza_type_id IN (
            SELECT pizza_type_id FROM pizza_master WHERE entity = 'pizza_type'
        )),
        false
    ) AS passes
    FROM (SELECT DISTINCT * FROM pizza_activity WHERE entity = 'pizza_sales')
)
SELECT sale_date, pizza_type_id,
    count(*) FILTER (passes) AS passed_rows,
    count(*) FILTER (NOT passes) AS rejected_rows,
    coalesce(sum(quantity_sold) FILTER (passes), 0)::BIGINT AS units_sold
FROM sales
GROUP BY ALL
