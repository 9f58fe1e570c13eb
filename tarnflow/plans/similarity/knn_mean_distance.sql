SELECT user_id, avg(distance) FILTER (neighbor_rank BETWEEN 2 AND 6) AS avg_distance
FROM (${user_distances})
GROUP BY user_id
