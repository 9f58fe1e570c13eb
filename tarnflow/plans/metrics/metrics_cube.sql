SELECT
    grouping(user_attributes_tier, payload_device_type, metadata_ab_variant)::INTEGER AS rolled_up,
    user_attributes_tier AS tier,
    payload_device_type AS device,
    metadata_ab_variant AS variant,
    count(*) AS total_events,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT metadata_session_id) AS unique_sessions,
    sum(payload_value) AS total_value,
    avg(payload_duration_ms) AS avg_duration_ms
FROM (${gold_events})
GROUP BY CUBE (user_attributes_tier, payload_device_type, metadata_ab_variant)
HAVING total_events > 0
