SELECT quote_line_scheduled_item_unique_key,
    record_effective_date,
    count(*) FILTER (side = 'QA') AS qa_rows,
    count(*) FILTER (side = 'DEV') AS dev_rows,
    CASE WHEN dev_rows = 0 THEN 'qa_only' WHEN qa_rows = 0 THEN 'dev_only' ELSE 'both' END
        AS key_status
FROM {{both_sides}}
GROUP BY 1, 2
