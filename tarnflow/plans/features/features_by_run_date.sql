-- The features of a table named dated_events: gold rows with a further column, run_date.
WITH numbers AS (
    SELECT
        run_date AS day,
        user_id AS person,
        count(*) AS total_events,
        count(DISTINCT event_type) AS unique_event_types,
        count(DISTINCT ts::DATE) AS days_active,
        max(ts::DATE) - min(ts::DATE) + 1 AS user_lifespan_days,
        count(*) FILTER (event_type = 'purchase') AS purchase_events,
        count(*) FILTER (event_type IN ('wishlist_add', 'wishlist_remove')) AS wishlist_events,
        count(*) FILTER (event_type = 'rating') AS rating_events,
        count(DISTINCT metadata_session_id) AS total_sessions,
        avg(payload_duration_ms) AS avg_session_duration_ms,
        max(payload_duration_ms) AS max_session_duration_ms,
        sum(payload_value) AS total_value,
        avg(payload_value) AS avg_event_value,
        avg(coalesce(payload_value, 0)) AS revenue_per_event,
        count(DISTINCT payload_device_type) AS device_types_used,
        run_date - max(ts::DATE) AS days_since_last_event,
        max(user_attributes_signup_days_ago) AS account_age_days,
        max(payload_previous_purchase_count) AS prev_purchase_count,
        avg(user_attributes_mrr_value) AS mrr_value,
        total_events / user_lifespan_days AS events_per_day,
        total_sessions / user_lifespan_days AS sessions_per_day
    FROM dated_events
    GROUP BY run_date, user_id
)
SELECT
    run_date,
    user_id,
    coalesce(COLUMNS(numbers.* EXCLUDE (day, person)), 0),
    if(user_tier = 'free', 1, 0) AS tier_free,
    if(user_tier = 'starter', 1, 0) AS tier_starter,
    if(user_tier = 'pro', 1, 0) AS tier_pro,
    if(user_tier = 'enterprise', 1, 0) AS tier_enterprise,
    if(user_country = 'AU', 1, 0) AS country_au,
    if(user_country = 'BR', 1, 0) AS country_br,
    if(user_country = 'CA', 1, 0) AS country_ca,
    if(user_country = 'DE', 1, 0) AS country_de,
    if(user_country = 'FR', 1, 0) AS country_fr,
    if(user_country = 'GB', 1, 0) AS country_gb,
    if(user_country = 'JP', 1, 0) AS country_jp,
    if(user_country = 'US', 1, 0) AS country_us,
    if(ab_variant = 'A', 1, 0) AS variant_a,
    if(ab_variant = 'B', 1, 0) AS variant_b,
    if(primary_device = 'mobile_android', 1, 0) AS device_mobile_android,
    if(primary_device = 'mobile_ios', 1, 0) AS device_mobile_ios,
    if(primary_device = 'tablet', 1, 0) AS device_tablet,
    if(primary_device = 'web', 1, 0) AS device_web,
    if(primary_source = 'api', 1, 0) AS source_api,
    if(primary_source = 'email', 1, 0) AS source_email,
    if(primary_source = 'mobile', 1, 0) AS source_mobile,
    if(primary_source = 'push', 1, 0) AS source_push,
    if(primary_source = 'web', 1, 0) AS source_web
FROM numbers
JOIN (${usual_categories}) ON run_date = day AND user_id IS NOT DISTINCT FROM person
