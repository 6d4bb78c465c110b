WITH parts (part) AS (
    VALUES (TIMESTAMP '2024-07-01'), (TIMESTAMP '2024-10-01'), (TIMESTAMP '2025-01-01')
),
compared AS (SELECT * FROM parts JOIN {{both_sides}} ON record_effective_date < part)
SELECT part AS executed_datetime,
    'intg_quote.Quote_Line' AS test_name,
    'GIS' AS source_system,
    * EXCLUDE (part),
    'qa' AS executed_by,
    NULL::VARCHAR AS remark
FROM {{three_steps}}
ORDER BY executed_datetime DESC
