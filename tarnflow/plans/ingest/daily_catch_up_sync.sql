WITH batches AS (
    SELECT
        ts::DATE + if(ts::TIME <= TIME '06:00', INTERVAL 6 HOURS, INTERVAL 30 HOURS) AS batch_end,
        count(*) AS batch_rows,
        max(ts) AS mark_after
    FROM (${incremental_extract})
    GROUP BY ALL
)
SELECT
    batch_end,
    batch_rows,
    coalesce(lag(mark_after) OVER (ORDER BY batch_end), (${high_water_mark})) AS mark_before,
    mark_after,
    ((SELECT count(*) FROM bronze_events) + sum(batch_rows) OVER (ORDER BY batch_end))::BIGINT AS target_rows
FROM batches
