WITH isolated AS (
    SELECT row_number() OVER (ORDER BY round(avg_distance, 9) DESC, user_id)::INTEGER AS isolation_rank, *
    FROM (${knn_mean_distance})
    WHERE avg_distance IS NOT NULL
    QUALIFY isolation_rank <= 100
), cells AS (
    SELECT user_id, feature, value, list_position(names, feature) AS position
    FROM (SELECT *, json_keys(to_json(users)) AS names FROM (${standardized_features}) AS users)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (user_id, names))))
), contributions AS (
    SELECT isolated.*, own.feature, own.position, sum((own.value - other.value) ** 2) AS contribution
    FROM isolated
    JOIN (${user_distances}) USING (user_id)
    JOIN cells AS own USING (user_id)
    JOIN cells AS other ON other.user_id = neighbor_user AND other.feature = own.feature
    WHERE neighbor_rank BETWEEN 2 AND 6
    GROUP BY ALL
)
SELECT
    isolation_rank,
    user_id,
    avg_distance,
    first(feature ORDER BY round(contribution, 6) DESC, position) FILTER (avg_distance > 0) AS top_feature,
    max(contribution) / nullif(sum(contribution), 0) AS top_feature_share
FROM contributions
GROUP BY isolation_rank, user_id, avg_distance
