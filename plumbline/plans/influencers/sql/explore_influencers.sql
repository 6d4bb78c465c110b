SELECT 1 AS step_no, 'top_followed_accounts' AS step_name, count(*) AS row_count
FROM {{top_followed_accounts}}
UNION ALL SELECT 2, 'repeated_accounts', count(*) FROM {{repeated_accounts}}
UNION ALL SELECT 3, 'surplus_posts', count(*) FROM {{surplus_posts}}
UNION ALL SELECT 4, 'distinct_usernames', count(*) FROM {{distinct_usernames}}
UNION ALL SELECT 5, 'recent_top_posts', count(*) FROM {{recent_top_posts}}
UNION ALL SELECT 6, 'truncate_post_timestamps', count(*) FROM {{truncate_post_timestamps}}
UNION ALL SELECT 7, 'prefix_like_totals', count(*) FROM {{prefix_like_totals}}
UNION ALL SELECT 8, 'cross_platform_totals', count(*) FROM {{cross_platform_totals}}
