SELECT *
FROM influencer_instagram
WHERE like_count > 0 AND comments_count > 0 AND follower_count > 0
