WITH grouped_events AS (SELECT *, payload_page AS grp FROM (${gold_events}))
SELECT
    grp AS page,
    events AS total_events,
    users AS unique_users,
    sessions AS unique_sessions,
    rounded_value AS avg_event_value,
    rounded_duration AS avg_duration_ms,
    value AS total_value_generated,
    rank() OVER (ORDER BY users DESC) AS sort_rank
FROM (${group_measures})
