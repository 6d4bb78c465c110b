WITH posts AS (
    SELECT username, count(*) AS post_rows, sum(like_count)::BIGINT AS total_likes,
        (sum(like_count) + sum(comments_count)) / sum(follower_count) AS engagement_rate
    FROM (SELECT DISTINCT * FROM {{engaged_posts}})
    GROUP BY ALL
),
channels AS (
    SELECT username, count(*) AS channel_rows,
        coalesce(sum(subscriber_count), 0)::BIGINT AS total_subscribers,
        coalesce(sum(total_view_count), 0)::BIGINT AS total_views
    FROM (SELECT DISTINCT * FROM influencer_youtube)
    GROUP BY ALL
)
SELECT username, post_rows, channel_rows, total_likes, total_subscribers, total_views,
    engagement_rate,
    if(total_subscribers > 0, total_views / total_subscribers, NULL) AS views_per_subscriber
FROM posts JOIN channels USING (username)
ORDER BY engagement_rate DESC, username
