SELECT DISTINCT *
FROM bronze_events
