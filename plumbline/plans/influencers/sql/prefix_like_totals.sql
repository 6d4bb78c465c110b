SELECT username, sum(like_count)::BIGINT AS total_likes
FROM influencer_instagram
WHERE starts_with(username, 'is')
GROUP BY ALL
ORDER BY total_likes DESC NULLS FIRST, username
