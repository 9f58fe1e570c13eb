WITH lookbacks AS (
    SELECT lookback_hours, (${high_water_mark}) - to_hours(lookback_hours) AS start
    FROM unnest([0, 1, 6, 24, 72, 168, 720]) AS choices (lookback_hours)
), missing AS (
    SELECT ts FROM source_events ANTI JOIN bronze_events USING (id)
)
SELECT
    lookback_hours,
    (SELECT count(*) FROM source_events WHERE ts > start) AS rows_fetched,
    (SELECT count(*) FROM missing WHERE ts > start) AS rows_appended,
    (SELECT count(*) FROM missing WHERE ts <= start OR ts IS NULL) AS rows_missed
FROM lookbacks
