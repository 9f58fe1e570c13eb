SELECT *
FROM source_events
WHERE ts > (${high_water_mark})
