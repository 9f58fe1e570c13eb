WITH raw_events AS (SELECT * FROM bronze_events)
SELECT * FROM (${flattened_events})
