WITH nearest AS (
    SELECT DISTINCT ON (user_id) user_id, other AS nearest_customer, distance
    FROM (${behavior_distances})
    WHERE tier = 'free' AND other_tier IN ('pro', 'enterprise')
    ORDER BY round(distance, 9), other
)
SELECT *, row_number() OVER (ORDER BY round(distance, 9), user_id) AS audience_rank
FROM nearest
