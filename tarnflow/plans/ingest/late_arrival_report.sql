WITH delays AS (
    SELECT ts, epoch_us(max(ts) OVER (ORDER BY id)) - epoch_us(ts) AS microseconds
    FROM source_events
    WHERE ts IS NOT NULL
)
SELECT
    ts::DATE AS event_date,
    count(*) AS events,
    count(*) FILTER (microseconds > 60 * 1e6) AS over_one_minute,
    count(*) FILTER (microseconds > 3600 * 1e6) AS over_one_hour,
    count(*) FILTER (microseconds > 72 * 3600 * 1e6) AS over_three_days,
    max(microseconds) // 1000000 AS max_lateness_seconds
FROM delays
GROUP BY ALL
