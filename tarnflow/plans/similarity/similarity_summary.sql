SELECT
    count(*) AS user_count,
    first(user_id ORDER BY round(avg_distance, 9) DESC, user_id) FILTER (avg_distance >= 0) AS most_isolated_user,
    round(max(avg_distance), 4) AS most_isolated_distance,
    first(user_id ORDER BY round(avg_distance, 9), user_id) FILTER (avg_distance >= 0) AS most_central_user,
    round(min(avg_distance), 4) AS most_central_distance,
    round(avg(avg_distance), 4) AS avg_neighbor_distance
FROM (${knn_mean_distance})
