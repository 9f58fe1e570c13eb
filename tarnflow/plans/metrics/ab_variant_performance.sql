WITH grouped_events AS (SELECT *, [metadata_ab_variant, event_type] AS grp FROM (${gold_events}))
SELECT
    grp[1] AS variant,
    grp[2] AS event_type,
    events AS event_count,
    users AS unique_users,
    sessions AS unique_sessions,
    rounded_value AS avg_event_value,
    rounded_duration AS avg_duration_ms,
    rank() OVER (PARTITION BY grp[1] ORDER BY events DESC) AS sort_rank
FROM (${group_measures})
