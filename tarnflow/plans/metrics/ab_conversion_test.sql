WITH tested AS (
    SELECT user_id, event_type, metadata_ab_variant AS side
    FROM (${gold_events})
    WHERE user_id IS NOT NULL AND side IN ('A', 'B')
    QUALIFY count(DISTINCT side) OVER (PARTITION BY user_id) = 1
), counts AS (
    SELECT
        event_type,
        (SELECT count(DISTINCT user_id) FROM tested WHERE side = 'A') AS users_a,
        (SELECT count(DISTINCT user_id) FROM tested WHERE side = 'B') AS users_b,
        count(DISTINCT user_id) FILTER (side = 'A') AS converted_a,
        count(DISTINCT user_id) FILTER (side = 'B') AS converted_b
    FROM tested
    WHERE event_type IS NOT NULL
    GROUP BY event_type
)
SELECT
    * EXCLUDE (p),
    CASE WHEN users_a > 0 AND users_b > 0 AND p < 1
        THEN (converted_b / users_b - converted_a / users_a) / sqrt(p * (1 - p) * (1 / users_a + 1 / users_b))
    END AS z_score,
    coalesce(abs(z_score) > 1.96, false) AS significant
FROM (SELECT *, (converted_a + converted_b) / (users_a + users_b) AS p FROM counts)
