-- The compared columns of the rebuilt and the delivered rows.
SELECT 'QA' AS side, * EXCLUDE (audit_is_active_record, audit_is_delete_record)
FROM {{build_schedule_items}}
UNION ALL
SELECT 'DEV', * EXCLUDE (audit_is_active_record, audit_is_delete_record)
FROM {{snapshot_delivered_items}}
