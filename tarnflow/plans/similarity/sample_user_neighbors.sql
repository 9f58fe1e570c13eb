SELECT * REPLACE (round(distance, 4) AS distance)
FROM (${knn_self_join})
QUALIFY dense_rank() OVER (ORDER BY user_id) - 1 IN (0, 10, 25)
