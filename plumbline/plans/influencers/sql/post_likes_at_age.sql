WITH counts AS (
    SELECT post_media_url,
        epoch_us(collected_at) - epoch_us(post_timestamp) AS age,
        max(like_count) AS likes
    FROM influencer_post_collection
    WHERE post_media_url <> '' AND like_count >= 0 AND collected_at >= post_timestamp
    GROUP BY ALL
),
stretches AS (
    SELECT *, lead(age) OVER post AS next_age, lead(likes) OVER post AS next_likes
    FROM counts
    WINDOW post AS (PARTITION BY post_media_url ORDER BY age)
),
ages AS (SELECT age_days, age_days * 86400000000 AS wanted FROM (VALUES (1), (3), (7)) t (age_days))
SELECT post_media_url,
    age_days,
    if(age = wanted, likes, likes + (next_likes - likes) * ((wanted - age) / (next_age - age)))
        AS likes_at_age
FROM stretches
JOIN ages ON age = wanted OR age < wanted AND wanted < next_age
