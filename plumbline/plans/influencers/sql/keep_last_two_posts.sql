SELECT *, (row_number() OVER (
    PARTITION BY user_id
    ORDER BY post_timestamp DESC NULLS LAST, username NULLS FIRST, follower_count NULLS FIRST,
        like_count NULLS FIRST, comments_count NULLS FIRST, profile_url NULLS FIRST,
        post_media_url NULLS FIRST
))::INTEGER AS recency
FROM (SELECT DISTINCT * FROM influencer_instagram)
QUALIFY recency <= 2
