WITH compared AS {{both_sides}},
qa AS (SELECT * EXCLUDE (side) FROM compared WHERE side = 'QA'),
dev AS (SELECT * EXCLUDE (side) FROM compared WHERE side = 'DEV')
SELECT 'QA' AS side, * FROM (FROM qa EXCEPT FROM dev)
UNION ALL
SELECT 'DEV', * FROM (FROM dev EXCEPT FROM qa)
