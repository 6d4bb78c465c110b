WITH items AS (
    SELECT pol_no, pol_ver_dt, pol_item_ins_no,
        (sch_no, item_ins_typ, pol_ver_planloc_no, pol_item_desc1) AS tracked
    FROM {{earliest_items}}
    WHERE pol_no IS NOT NULL AND pol_item_ins_no IS NOT NULL
),
steps AS (
    SELECT pol_no, pol_ver_dt,
        lag(pol_ver_dt) OVER (PARTITION BY pol_no ORDER BY pol_ver_dt) AS previous_ver_dt
    FROM (SELECT DISTINCT pol_no, pol_ver_dt FROM items)
    QUALIFY previous_ver_dt IS NOT NULL
),
later AS (
    SELECT steps.*, pol_item_ins_no, tracked AS now FROM steps JOIN items USING (pol_no, pol_ver_dt)
),
earlier AS (
    SELECT s.*, pol_item_ins_no, tracked AS was
    FROM steps s JOIN items i ON i.pol_no = s.pol_no AND i.pol_ver_dt = s.previous_ver_dt
)
SELECT pol_no, pol_ver_dt, previous_ver_dt,
    count(*) FILTER (was IS NULL) AS items_added,
    count(*) FILTER (now IS NULL) AS items_removed,
    count(*) FILTER (was IS NOT NULL AND now IS NOT NULL AND was IS DISTINCT FROM now)
        AS items_changed,
    count(*) FILTER (was IS NOT DISTINCT FROM now) AS items_unchanged
FROM later FULL JOIN earlier USING (pol_no, pol_ver_dt, previous_ver_dt, pol_item_ins_no)
GROUP BY ALL
