-- Every user's distance to every user without the tier's features, by brute force: for small tables only.
WITH vectors AS (
    SELECT
        user_id,
        [*COLUMNS(* EXCLUDE (user_id, mrr_value, tier_free, tier_starter, tier_pro, tier_enterprise))] AS vector
    FROM (${standardized_features})
), users AS (
    SELECT user_id, vector, if(user_tier IN ('free', 'starter', 'pro', 'enterprise'), user_tier, NULL) AS tier
    FROM vectors
    JOIN (${user_modal_categories}) USING (user_id)
)
SELECT a.user_id, a.tier, b.user_id AS other, b.tier AS other_tier, list_distance(a.vector, b.vector) AS distance
FROM users AS a, users AS b
