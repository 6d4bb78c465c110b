SELECT user_id, username, max(follower_count) AS max_followers
FROM influencer_instagram
GROUP BY ALL
ORDER BY max_followers DESC NULLS FIRST, user_id NULLS LAST, username NULLS LAST
LIMIT 2
