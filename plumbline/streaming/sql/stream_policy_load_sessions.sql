WITH moments AS (
    SELECT pol_no, audit_stage_insert_time AS loaded, count(*) AS copies
    FROM pol_item_ins
    WHERE pol_no IS NOT NULL AND audit_stage_insert_time IS NOT NULL
    GROUP BY ALL
),
pauses AS (
    SELECT *, loaded > lag(loaded) OVER (PARTITION BY pol_no ORDER BY loaded) + INTERVAL 30 MINUTES
        AS paused
    FROM moments
),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY pol_no ORDER BY loaded) AS session_no
    FROM pauses
)
SELECT pol_no, min(loaded) AS first_loaded, max(loaded) AS last_loaded,
    sum(copies)::BIGINT AS row_count
FROM numbered
GROUP BY pol_no, session_no
