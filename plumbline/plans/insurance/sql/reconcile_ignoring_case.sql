WITH everything AS (
    SELECT 'QA' AS side, * FROM {{build_schedule_items}}
    UNION ALL
    SELECT 'DEV', * FROM quote_line_schedule_item
),
folded AS (
    SELECT 1 AS part, side, translate(
        rtrim(COLUMNS(* EXCLUDE (side, audit_is_active_record, audit_is_delete_record))::TEXT, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
    FROM everything
),
compared AS (FROM folded WHERE source_system_code = 'gis'),
parts AS (SELECT 1 AS part)
SELECT * EXCLUDE (part) FROM {{three_steps}}
