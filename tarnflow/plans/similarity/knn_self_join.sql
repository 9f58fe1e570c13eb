SELECT *
FROM (${user_distances})
WHERE neighbor_rank <= 5
