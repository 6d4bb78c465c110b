SELECT user_id, username
FROM influencer_instagram
WHERE user_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
