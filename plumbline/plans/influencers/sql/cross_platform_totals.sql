SELECT username,
    sum(like_count)::BIGINT AS total_insta_likes,
    coalesce(sum(subscriber_count), 0)::BIGINT AS total_subscriber,
    coalesce(sum(total_view_count), 0)::BIGINT AS total_youtube_view
FROM {{engaged_posts}} LEFT JOIN influencer_youtube USING (username)
GROUP BY ALL
ORDER BY username NULLS LAST
LIMIT 5
