WITH cells AS (
    SELECT column_name, cell FROM pol_item_ins
    UNPIVOT (cell FOR column_name IN (
        pol_item_desc1, pol_item_desc2, pol_item_desc3, pol_item_desc4
    ))
    UNION ALL
    SELECT column_name, cell FROM ii_rec
    UNPIVOT (cell FOR column_name IN (
        rec_model, rec_yr, rec_hp, rec_max_speed, rec_len, rec_engine_cc
    ))
),
kinds AS (
    SELECT 'truncated' AS loss_kind, unnest(
        ['pol_item_desc1', 'pol_item_desc2', 'pol_item_desc3', 'pol_item_desc4', 'rec_model']
    ) AS column_name
    UNION ALL
    SELECT 'not_integer', unnest(['rec_yr', 'rec_hp', 'rec_max_speed', 'rec_len', 'rec_engine_cc'])
),
checked AS (
    SELECT column_name, loss_kind, cell,
        if(if(loss_kind = 'truncated', length(cell) > 256, number IS NULL), cell, NULL) AS lost
    FROM kinds LEFT JOIN cells USING (column_name) LEFT JOIN {{whole_numbers}} ON typed = cell
)
SELECT column_name, loss_kind,
    count(cell) AS filled_values,
    count(lost) AS lost_values,
    count(DISTINCT lost) AS distinct_lost,
    max(length(lost))::INTEGER AS longest_lost
FROM checked
GROUP BY ALL
