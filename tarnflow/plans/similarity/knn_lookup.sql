SELECT request_id, user_id, neighbor_rank, neighbor_user, round(distance, 4) AS distance
FROM neighbor_requests
JOIN (${user_distances}) USING (user_id)
WHERE neighbor_rank <= coalesce(k, 5)
