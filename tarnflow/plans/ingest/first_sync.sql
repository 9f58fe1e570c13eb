SELECT *
FROM source_events
WHERE ts > TIMESTAMP '1970-01-01'
