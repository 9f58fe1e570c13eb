SELECT
    date_trunc('hour', ts) AS hour_start,
    payload_device_type AS device,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'purchase') AS purchase_events,
    sum(payload_value) AS total_value,
    avg(payload_duration_ms) AS avg_duration_ms
FROM (${gold_events})
WHERE ts IS NOT NULL
GROUP BY ALL
