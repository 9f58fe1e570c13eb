WITH gold AS (
    SELECT * FROM (${gold_incremental_refresh})
), totals AS (
    SELECT
        count(*) AS events,
        sum(payload_value) AS value,
        sum(coalesce(payload_value, 0)) AS filled_value,
        count(user_attributes_signup_days_ago) AS aged_events,
        count(DISTINCT [user_id]) AS users,
        count(DISTINCT [user_attributes_tier]) AS tiers,
        count(DISTINCT [payload_device_type]) AS devices,
        count(DISTINCT [metadata_ab_variant, event_type]) AS arms,
        count(DISTINCT [payload_page]) AS pages,
        count(DISTINCT list_filter([7, 30, 90], lambda last_day: last_day < user_attributes_signup_days_ago))
            FILTER (user_attributes_signup_days_ago IS NOT NULL) AS cohorts
    FROM gold
)
SELECT 'bronze' AS table_name, events AS row_count, events AS event_count, NULL AS total_value FROM totals
UNION ALL SELECT 'gold', events, events, value FROM totals
UNION ALL SELECT 'revenue_by_tier', tiers, events, NULL FROM totals
UNION ALL SELECT 'engagement_by_device', devices, events, value FROM totals
UNION ALL SELECT 'ab_variant_performance', arms, events, NULL FROM totals
UNION ALL SELECT 'page_performance', pages, events, value FROM totals
UNION ALL SELECT 'user_lifecycle', cohorts, aged_events, NULL FROM totals
UNION ALL SELECT 'user_features', users, events, filled_value FROM totals
