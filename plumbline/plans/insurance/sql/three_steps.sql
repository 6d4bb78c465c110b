-- The three-step report for each `part` of the enclosing statement's `parts`, from its `compared`.
WITH qa AS (SELECT * EXCLUDE (side) FROM compared WHERE side = 'QA'),
dev AS (SELECT * EXCLUDE (side) FROM compared WHERE side = 'DEV'),
shared_keys AS (
    SELECT part, quote_line_scheduled_item_unique_key, record_effective_date FROM qa
    INTERSECT
    SELECT part, quote_line_scheduled_item_unique_key, record_effective_date FROM dev
),
shared_rows AS (FROM qa INTERSECT FROM dev),
counts AS (
    SELECT part,
        (SELECT count(*) FROM qa t WHERE t.part IS NOT DISTINCT FROM p.part) AS q,
        (SELECT count(*) FROM dev t WHERE t.part IS NOT DISTINCT FROM p.part) AS d,
        (SELECT count(*) FROM shared_keys t WHERE t.part IS NOT DISTINCT FROM p.part) AS k,
        (SELECT count(*) FROM shared_rows t WHERE t.part IS NOT DISTINCT FROM p.part) AS r
    FROM parts p
)
SELECT part,
    q AS qa_count,
    d AS dev_count,
    if(q = d, 'PASS', 'FAIL') AS step_1_count_validation,
    k AS bk_matched_count,
    q - k AS bk_not_matched_count,
    if(q = k, 'PASS', 'FAIL') AS step_2_bk_validation,
    r AS matched_records,
    q - r AS not_matched_records,
    if(q = r AND d = r, 'PASS', 'FAIL') AS step_3_data_validation
FROM counts
