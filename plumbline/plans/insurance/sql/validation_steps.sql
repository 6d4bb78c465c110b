-- A validation's report without the columns that describe the run.
WITH compared AS (SELECT 1 AS part, * FROM {{both_sides}}),
parts AS (SELECT 1 AS part)
SELECT * EXCLUDE (part) FROM {{three_steps}}
