WITH keys AS (
    SELECT sum(in_dev) AS held, sum(in_qa) AS holds, CASE
        WHEN sum(in_dev) = 0 THEN 'inserted'
        WHEN sum(in_qa) = 0 THEN 'deleted'
        WHEN bool_and(in_qa = in_dev) THEN 'unchanged'
        ELSE 'replaced'
    END AS merge_action
    FROM {{row_tally}}
    GROUP BY quote_line_scheduled_item_unique_key, record_effective_date
    UNION ALL
    SELECT count(*), count(*), 'other_source'
    FROM quote_line_schedule_item
    WHERE source_system_code IS DISTINCT FROM 'GIS'
    GROUP BY quote_line_scheduled_item_unique_key, record_effective_date
),
actions (merge_action) AS (
    VALUES ('inserted'), ('deleted'), ('unchanged'), ('replaced'), ('other_source')
)
SELECT merge_action,
    count(held) AS key_count,
    coalesce(sum(held), 0)::BIGINT AS rows_before,
    coalesce(sum(holds), 0)::BIGINT AS rows_after
FROM actions LEFT JOIN keys USING (merge_action)
GROUP BY ALL
