WITH checked AS (
    SELECT record_effective_date::DATE AS version_day, in_dev, in_qa, sum(in_qa) OVER (
        PARTITION BY quote_line_scheduled_item_unique_key, record_effective_date
    ) AS key_in_qa
    FROM {{row_tally}}
)
SELECT version_day,
    sum(in_dev)::BIGINT AS dev_rows,
    sum(if(in_qa > 0, in_dev, 0))::BIGINT AS identical_rows,
    sum(if(in_qa = 0 AND key_in_qa > 0, in_dev, 0))::BIGINT AS differing_rows,
    sum(if(key_in_qa = 0, in_dev, 0))::BIGINT AS unknown_rows
FROM checked
WHERE in_dev > 0
GROUP BY ALL
