WITH gold AS (${gold_events}), pairs (field, user_id, one, other) AS (
    SELECT 'tier', user_id, metadata_user_tier, user_attributes_tier FROM gold
    UNION ALL SELECT 'country', user_id, metadata_country, user_attributes_country FROM gold
    UNION ALL
    SELECT 'account_age', user_id, metadata_days_since_signup::TEXT, user_attributes_signup_days_ago::TEXT FROM gold
)
SELECT
    fields.field,
    count(pairs.field) FILTER (one IS NULL AND other IS NULL) AS both_null,
    count(one) FILTER (other IS NULL) AS only_metadata,
    count(other) FILTER (one IS NULL) AS only_user_attributes,
    count(*) FILTER (one = other) AS agree,
    count(*) FILTER (one != other) AS disagree,
    disagree / nullif(agree + disagree, 0) AS disagreement_rate,
    count(DISTINCT user_id) FILTER (one != other) AS disagreeing_users
FROM (VALUES ('tier'), ('country'), ('account_age')) fields (field)
LEFT JOIN pairs ON pairs.field = fields.field
GROUP BY fields.field
