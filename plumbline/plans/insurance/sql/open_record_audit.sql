WITH records AS (
    SELECT entity, record_expiry_date,
        CASE entity
            WHEN 'quote_header' THEN quote_policy_number
            WHEN 'geographical_location' THEN geographical_location_id
        END AS record_id,
        record_expiry_date::DATE IS NOT DISTINCT FROM DATE '9999-12-31' AS is_open
    FROM intg_record
    WHERE source_system_code = 'GIS'
)
SELECT entity, record_id,
    count(*) AS record_count,
    count(*) FILTER (is_open) AS open_records,
    max(record_expiry_date) FILTER (NOT is_open) AS last_expiry
FROM records
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING open_records <> 1
