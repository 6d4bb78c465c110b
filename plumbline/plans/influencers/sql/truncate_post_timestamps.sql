SELECT * REPLACE (post_timestamp::DATE::TIMESTAMP AS post_timestamp) FROM influencer_instagram
