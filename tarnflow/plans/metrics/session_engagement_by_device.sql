WITH events AS (
    SELECT *, count(payload_device_type) OVER (PARTITION BY metadata_session_id, payload_device_type) AS uses
    FROM (${gold_events})
    WHERE metadata_session_id IS NOT NULL
), sessions AS (
    SELECT
        first(payload_device_type ORDER BY uses DESC, payload_device_type) AS device,
        count(*) AS length,
        bool_or(event_type = 'purchase') AS has_purchase,
        coalesce(sum(payload_duration_ms), 0) AS duration,
        coalesce(sum(payload_value), 0) AS value
    FROM events
    GROUP BY metadata_session_id
)
SELECT
    device,
    count(*) AS sessions,
    count(*) FILTER (length = 1) AS single_event_sessions,
    count(*) FILTER (has_purchase) AS purchase_sessions,
    avg(length) AS avg_events,
    avg(duration) AS avg_duration_ms,
    avg(value) AS avg_value
FROM sessions
GROUP BY device
