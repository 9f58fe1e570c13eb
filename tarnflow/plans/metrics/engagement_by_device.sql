WITH grouped_events AS (SELECT *, payload_device_type AS grp FROM (${gold_events}))
SELECT
    grp AS device,
    sessions AS unique_sessions,
    users AS unique_users,
    rounded_duration AS avg_session_duration_ms,
    rounded_value AS avg_event_value,
    value AS total_event_value,
    events AS total_events,
    rank() OVER (ORDER BY sessions DESC) AS sort_rank
FROM (${group_measures})
