SELECT user_id, username
FROM influencer_instagram
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY username NULLS FIRST) > 1
