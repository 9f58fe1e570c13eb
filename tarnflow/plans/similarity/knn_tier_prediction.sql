WITH distances AS (
    SELECT * FROM (${behavior_distances})
), voters AS (
    SELECT user_id, other_tier, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), other) AS place
    FROM distances
    WHERE other != user_id AND other_tier IS NOT NULL
    QUALIFY place <= 5
), winners AS (
    SELECT user_id, other_tier AS predicted_tier, count(*) AS tally
    FROM voters
    GROUP BY user_id, other_tier
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(place)) = 1
)
SELECT user_id, tier AS known_tier, predicted_tier, coalesce(tally, 0)::INTEGER AS votes
FROM distances
LEFT JOIN winners USING (user_id)
WHERE other = user_id
