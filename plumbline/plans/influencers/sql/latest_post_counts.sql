SELECT *,
    count(DISTINCT collected_at) OVER (PARTITION BY post_media_url) AS times_collected,
    min(collected_at) OVER (PARTITION BY post_media_url) AS first_collected_at
FROM influencer_post_collection
WHERE post_media_url <> ''
QUALIFY row_number() OVER (
    PARTITION BY post_media_url
    ORDER BY collected_at DESC NULLS LAST, user_id NULLS FIRST, username NULLS FIRST,
        follower_count NULLS FIRST, like_count NULLS FIRST, comments_count NULLS FIRST,
        post_timestamp NULLS FIRST, profile_url NULLS FIRST
) = 1
