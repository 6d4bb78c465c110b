WITH compared AS (SELECT record_effective_date::DATE AS part, * FROM {{both_sides}}),
parts AS (SELECT DISTINCT part FROM compared)
SELECT part AS version_day, * EXCLUDE (part) FROM {{three_steps}}
