WITH entities (entity) AS (
    VALUES ('ingredient'), ('pizza_type'), ('pizza_recipe'), ('production_batch'), ('pizza_sales')
)
SELECT entity,
    coalesce(sum(copies), 0)::BIGINT AS rows_read,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
    count(*) FILTER (reason = 'duplicate_key') AS duplicate_key,
    count(*) FILTER (reason = 'null_required') AS null_required,
    count(*) FILTER (reason = 'too_long') AS too_long,
    count(*) FILTER (reason = 'out_of_range') AS out_of_range,
    count(*) FILTER (reason = 'orphan') AS orphan,
    count(id) FILTER (reason IS NULL) AS accepted
FROM entities LEFT JOIN {{screened_pizza_rows}} USING (entity)
GROUP BY ALL
