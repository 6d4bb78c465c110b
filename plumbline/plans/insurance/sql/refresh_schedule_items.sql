-- Two whole rebuilds compared: one of the rows loaded up to the mark, and one of all rows.
WITH new_items AS {{build_schedule_items}},
old_items AS (
    WITH mark AS (SELECT TIMESTAMP '2024-10-03'),
    pol_ver AS (FROM main.pol_ver WHERE (audit_stage_insert_time > (FROM mark)) IS NOT TRUE),
    pol_ver_planloc AS (
        FROM main.pol_ver_planloc WHERE (audit_stage_insert_time > (FROM mark)) IS NOT TRUE
    ),
    pol_item_ins AS (
        FROM main.pol_item_ins WHERE (audit_stage_insert_time > (FROM mark)) IS NOT TRUE
    ),
    pol_cov_coding AS (
        FROM main.pol_cov_coding WHERE (audit_stage_insert_time > (FROM mark)) IS NOT TRUE
    ),
    pol_cov_amts AS (
        FROM main.pol_cov_amts WHERE (audit_stage_insert_time > (FROM mark)) IS NOT TRUE
    ),
    ii_rec AS (FROM main.ii_rec WHERE (audit_stage_insert_time > (FROM mark)) IS NOT TRUE)
    FROM {{build_schedule_items}}
),
fates AS (
    SELECT 'added' AS fate, * FROM (FROM new_items EXCEPT FROM old_items)
    UNION ALL
    SELECT 'removed', * FROM (FROM old_items EXCEPT FROM new_items)
    UNION ALL
    SELECT 'kept', * FROM (FROM old_items INTERSECT FROM new_items)
)
SELECT quote_line_scheduled_item_unique_key,
    record_effective_date,
    if(bool_and(fate = 'added'), 'inserted', 'updated') AS change_type,
    count(*) FILTER (fate = 'added') AS rows_added,
    count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate <> 'removed') AS rows_after
FROM fates
GROUP BY ALL
HAVING rows_added + rows_removed > 0
