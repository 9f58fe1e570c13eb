SELECT
    user_id,
    max(neighbor_user) FILTER (neighbor_rank = 2) AS nearest_neighbor_1,
    max(distance) FILTER (neighbor_rank = 2) AS nn_distance_1
FROM (${user_distances})
GROUP BY user_id
