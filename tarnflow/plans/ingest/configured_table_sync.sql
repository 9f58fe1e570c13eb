WITH columns AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns
), watermarks (table_name, column_name, moment) AS (
    SELECT 'source_events', 'ts', ts FROM source_events
    UNION ALL SELECT 'event_corrections', 'ts', ts FROM event_corrections
    UNION ALL SELECT 'event_corrections', 'corrected_at', corrected_at FROM event_corrections
    UNION ALL SELECT 'migrated_events', 'ts', ts FROM migrated_events
    UNION ALL SELECT 'migrated_events', 'received_at', received_at FROM migrated_events
), copied AS (
    SELECT table_name, column_name, count(*) AS size, max(moment) AS latest
    FROM watermarks
    WHERE moment > TIMESTAMP '1970-01-01'
    GROUP BY ALL
)
SELECT
    config_id,
    CASE
        WHEN source_table NOT IN ('source_events', 'event_corrections', 'migrated_events', 'exported_events')
            THEN 'unknown_table'
        WHEN data_type IS NULL THEN 'unknown_column'
        WHEN data_type NOT LIKE 'TIMESTAMP%' THEN 'not_timestamp'
        ELSE 'synced'
    END AS status,
    if(status = 'synced', coalesce(size, 0), NULL) AS batch_rows,
    if(status = 'synced', coalesce(latest, TIMESTAMP '1970-01-01'), NULL) AS high_water_mark
FROM sync_configs
LEFT JOIN columns ON table_name = source_table AND column_name = coalesce(watermark_column, 'ts')
LEFT JOIN copied USING (table_name, column_name)
