SELECT *
FROM source_events
