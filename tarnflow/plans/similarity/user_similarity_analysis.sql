SELECT user_count, 43 AS feature_count, * EXCLUDE (user_count)
FROM (${similarity_summary})
