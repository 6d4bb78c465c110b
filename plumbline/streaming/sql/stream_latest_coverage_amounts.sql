SELECT latest.*, (
    SELECT count(*) FROM pol_cov_amts sent
    WHERE sent.pol_ver_dt = latest.pol_ver_dt
        AND sent.pol_cov_no IS NOT DISTINCT FROM latest.pol_cov_no
) AS rows_seen
FROM {{latest_coverage_amounts}} latest
