WITH cells AS (
    SELECT column_name, cell, count(*) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{snapshot_delivered_items}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
    if(
        column_type = 'VARCHAR',
        coalesce(sum(copies) FILTER (regexp_full_match(cell, ' *')), 0),
        NULL
    )::BIGINT AS blank_count,
    if(column_type = 'VARCHAR', max(length(cell)), NULL)::INTEGER AS max_length
FROM {{delivered_column_types}} LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type
