SELECT username, like_count, post_timestamp, profile_url, post_media_url
FROM influencer_instagram
WHERE post_timestamp >= TIMESTAMP '2024-12-01'
ORDER BY like_count DESC NULLS FIRST, post_timestamp DESC, username NULLS LAST,
    profile_url NULLS LAST, post_media_url NULLS LAST
LIMIT 5
