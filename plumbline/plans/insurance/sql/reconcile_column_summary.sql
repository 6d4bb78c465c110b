WITH outcomes AS (
    SELECT column_name, CASE
        WHEN qa_value IS NOT DISTINCT FROM dev_value THEN 'equal'
        WHEN qa_value IS NULL THEN 'no qa'
        WHEN dev_value IS NULL THEN 'no dev'
        WHEN translate(rtrim(qa_value, ' '), upper_case, lower(upper_case))
            = translate(rtrim(dev_value, ' '), upper_case, lower(upper_case)) THEN 'cosmetic'
        ELSE 'other'
    END AS outcome
    FROM (SELECT *, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS upper_case FROM {{paired_cells}})
)
SELECT column_name,
    count(outcome) AS pair_count,
    count(*) FILTER (outcome = 'equal') AS equal_values,
    count(*) FILTER (outcome = 'no qa') AS null_in_qa,
    count(*) FILTER (outcome = 'no dev') AS null_in_dev,
    count(*) FILTER (outcome = 'cosmetic') AS cosmetic,
    count(*) FILTER (outcome = 'other') AS other_difference
FROM {{delivered_column_types}} LEFT JOIN outcomes USING (column_name)
WHERE NOT starts_with(column_name, 'audit_') AND column_name NOT IN (
    'quote_line_scheduled_item_unique_key', 'record_effective_date', 'quote_line_coverage_id'
)
GROUP BY ALL
