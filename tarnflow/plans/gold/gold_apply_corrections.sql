WITH versions AS (
    SELECT ts, payload_value, true AS is_before, id NOT IN (SELECT id FROM event_corrections) AS is_after
    FROM (${gold_events})
    UNION ALL
    SELECT ts, payload_value, false, true
    FROM (WITH raw_events AS (${corrections_in_force}) SELECT * FROM (${flattened_events}))
)
SELECT
    ts::DATE AS event_date,
    count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (NOT is_after) AS rows_deleted,
    count(*) FILTER (NOT is_before) AS rows_inserted,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(payload_value) FILTER (is_before), 0) AS value_before,
    coalesce(sum(payload_value) FILTER (is_after), 0) AS value_after
FROM versions
GROUP BY ALL
HAVING rows_deleted + rows_inserted > 0
