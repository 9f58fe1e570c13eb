-- Every user's distance to every user, by brute force: for small tables only.
WITH users AS (
    SELECT user_id, [*COLUMNS(* EXCLUDE (user_id))] AS vector FROM (${standardized_features})
)
SELECT
    a.user_id,
    row_number() OVER (
        PARTITION BY a.user_id ORDER BY a.user_id != b.user_id, round(list_distance(a.vector, b.vector), 9), b.user_id
    )::INTEGER AS neighbor_rank,
    b.user_id AS neighbor_user,
    list_distance(a.vector, b.vector) AS distance
FROM users AS a, users AS b
