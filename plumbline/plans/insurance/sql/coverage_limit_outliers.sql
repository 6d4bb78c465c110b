WITH limits AS (
    SELECT pol_ver_dt, pol_cov_no, pol_no, item_ins_typ, cov_amt
    FROM {{latest_coverage_amounts}} a
    JOIN {{earliest_items}} i USING (pol_no, pol_ver_dt, pol_item_ins_no)
    WHERE cov_amt IS NOT NULL
),
quartiles AS (
    SELECT item_ins_typ,
        list(cov_amt ORDER BY cov_amt)[(count(*) + 3) // 4] AS q1,
        list(cov_amt ORDER BY cov_amt)[(3 * count(*) + 3) // 4] AS q3
    FROM limits
    GROUP BY 1
)
SELECT limits.*, q1, q3
FROM limits JOIN quartiles ON limits.item_ins_typ IS NOT DISTINCT FROM quartiles.item_ins_typ
WHERE cov_amt < q1 - 3 * (q3 - q1) OR cov_amt > q3 + 3 * (q3 - q1)
