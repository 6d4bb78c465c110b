SELECT entity, row_id,
    if(row_id IS NULL, 'null', 'duplicate') AS violation,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM {{pizza_rows}} GROUP BY ALL)
GROUP BY ALL
HAVING row_id IS NULL OR row_count > 1
