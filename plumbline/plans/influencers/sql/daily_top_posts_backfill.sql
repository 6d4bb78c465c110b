WITH days AS (SELECT DATE '2024-01-01' + range::INTEGER AS as_of_date FROM range(366))
SELECT as_of_date,
    (row_number() OVER (
        PARTITION BY as_of_date
        ORDER BY like_count DESC, user_id NULLS FIRST, username NULLS FIRST,
            follower_count NULLS FIRST, comments_count NULLS FIRST, post_timestamp,
            profile_url NULLS FIRST, post_media_url NULLS FIRST
    ))::INTEGER AS place,
    username, like_count, post_timestamp, post_media_url
FROM days
JOIN (SELECT DISTINCT * FROM influencer_instagram WHERE like_count IS NOT NULL)
    ON post_timestamp::DATE BETWEEN as_of_date - 30 AND as_of_date
QUALIFY place <= 5
