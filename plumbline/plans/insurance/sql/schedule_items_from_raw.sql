WITH items AS (FROM pol_item_ins),
locations AS (FROM pol_ver_planloc),
codings AS (FROM pol_cov_coding),
amounts AS (FROM pol_cov_amts),
units AS (FROM ii_rec)
SELECT quote_line_scheduled_item_unique_key,
    record_effective_date,
    count(*) AS row_count,
    count(DISTINCT quote_policy_number) AS policies,
    count(DISTINCT quote_line_coverage_id) AS coverages,
    count(DISTINCT limit_amount) AS limits,
    count(*) FILTER (audit_is_active_record = '1') AS active_rows
FROM {{assembled_items}}
GROUP BY ALL
