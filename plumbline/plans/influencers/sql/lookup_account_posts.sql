SELECT *
FROM influencer_instagram
WHERE user_id IN (SELECT user_id FROM {{top_followed_accounts}})
    OR user_id = -1
    OR user_id = (
        SELECT user_id
        FROM influencer_instagram
        WHERE user_id IS NOT NULL
        GROUP BY user_id
        ORDER BY count(*) DESC, user_id
        LIMIT 1
    )
