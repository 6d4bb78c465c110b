WITH placed AS (
    SELECT user_id, like_count,
        floor((post_timestamp::DATE - DATE '1970-01-01') / 10)::INTEGER - unnest([0, 1, 2]) AS slide
    FROM influencer_instagram
    WHERE user_id IS NOT NULL AND post_timestamp IS NOT NULL
)
SELECT user_id, (DATE '1970-01-01' + slide * 10)::TIMESTAMP AS window_start,
    count(*) AS post_rows,
    sum(like_count)::BIGINT AS total_likes,
    max(like_count) AS max_likes
FROM placed
GROUP BY ALL
