WITH months AS (
    SELECT user_id, date_trunc('month', post_timestamp)::DATE AS post_month,
        first(follower_count ORDER BY post_timestamp DESC, follower_count DESC) AS followers,
        max(follower_count) AS peak
    FROM influencer_instagram
    WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL AND follower_count > 0
    GROUP BY ALL
)
SELECT user_id, post_month, followers,
    followers - lag(followers) OVER w AS follower_change,
    max(peak) OVER w AS peak_followers
FROM months
WINDOW w AS (PARTITION BY user_id ORDER BY post_month)
