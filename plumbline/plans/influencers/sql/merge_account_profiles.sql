SELECT user_id, username, follower_count,
    count(*) OVER account AS post_rows,
    coalesce(sum(like_count) OVER account, 0)::BIGINT AS total_likes,
    min(post_timestamp) OVER account AS first_post_at,
    post_timestamp AS last_post_at
FROM (SELECT DISTINCT * FROM influencer_instagram)
WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL
WINDOW account AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    account ORDER BY post_timestamp DESC, username NULLS FIRST, follower_count NULLS FIRST
) = 1
