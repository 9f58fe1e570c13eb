SELECT
    metadata_session_id AS session_id,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'purchase') AS purchase_events,
    coalesce(sum(payload_duration_ms), 0)::BIGINT AS total_duration_ms,
    coalesce(sum(payload_value), 0) AS total_value,
    first(payload_page ORDER BY ts, id, payload_page) FILTER (ts IS NOT NULL AND payload_page IS NOT NULL) AS entry_page
FROM (${gold_events})
WHERE metadata_session_id IS NOT NULL
GROUP BY ALL
