SELECT * FROM bronze_events
UNION ALL
SELECT * FROM source_events ANTI JOIN bronze_events USING (id)
WHERE ts > (${high_water_mark}) - INTERVAL 72 HOURS
