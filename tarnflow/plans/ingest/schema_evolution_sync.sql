SELECT * FROM bronze_events
UNION ALL BY NAME
SELECT * FROM migrated_events WHERE ts > (${high_water_mark})
