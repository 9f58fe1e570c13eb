SELECT
    metric_table,
    coalesce(tier, device, variant, page, user_age_cohort) AS group_value,
    event_type,
    coalesce(total_events, event_count) AS total_events,
    unique_users,
    coalesce(unique_sessions, total_sessions) AS unique_sessions,
    avg_event_value,
    coalesce(avg_duration_ms, avg_session_duration_ms) AS avg_duration_ms,
    coalesce(total_event_value, total_value_generated) AS total_value,
    total_mrr,
    coalesce(avg_mrr, avg_mrr_per_user) AS avg_mrr
FROM (
    SELECT 'revenue_by_tier' AS metric_table, * FROM (${revenue_by_tier})
    UNION ALL BY NAME SELECT 'engagement_by_device' AS metric_table, * FROM (${engagement_by_device})
    UNION ALL BY NAME SELECT 'ab_variant_performance' AS metric_table, * FROM (${ab_variant_performance})
    UNION ALL BY NAME SELECT 'page_performance' AS metric_table, * FROM (${page_performance})
    UNION ALL BY NAME SELECT 'user_lifecycle' AS metric_table, * FROM (${user_lifecycle})
)
