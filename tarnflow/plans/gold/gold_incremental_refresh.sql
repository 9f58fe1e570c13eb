WITH raw_events AS (${incremental_sync})
SELECT * FROM (${flattened_events})
