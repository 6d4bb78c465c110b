-- Each distinct compared row with how often each side has it.
SELECT * EXCLUDE (side),
    count(*) FILTER (side = 'QA') AS in_qa,
    count(*) FILTER (side = 'DEV') AS in_dev
FROM {{both_sides}}
GROUP BY ALL
