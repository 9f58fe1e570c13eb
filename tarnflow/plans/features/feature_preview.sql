SELECT *
FROM (${user_features})
ORDER BY user_id NULLS LAST
LIMIT 10
