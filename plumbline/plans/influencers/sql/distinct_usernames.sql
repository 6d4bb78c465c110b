SELECT DISTINCT username FROM influencer_instagram
