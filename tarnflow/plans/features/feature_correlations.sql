WITH features AS (
    -- A row of nulls keeps every feature in the report when there are no users.
    SELECT * FROM (${standardized_features}) UNION ALL BY NAME SELECT NULL AS user_id
), cells AS (
    SELECT * FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(round(corr(a.value, b.value), 6), 'NaN') AS correlation
FROM cells AS a
JOIN cells AS b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.feature < b.feature
GROUP BY ALL
