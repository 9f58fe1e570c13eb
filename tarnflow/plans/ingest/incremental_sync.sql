SELECT * FROM bronze_events
UNION ALL
SELECT * FROM (${incremental_extract})
