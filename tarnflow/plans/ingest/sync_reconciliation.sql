SELECT
    id,
    CASE
        WHEN count(bronze.id) = 0 THEN if(max(source.ts) > (${high_water_mark}), 'pending', 'missed')
        WHEN count(source.id) = 0 THEN 'deleted'
        WHEN bool_or(source IS DISTINCT FROM bronze) THEN 'changed'
        WHEN count(*) > 1 THEN 'duplicated'
    END AS status,
    count(bronze.id) AS bronze_rows
FROM source_events AS source
FULL JOIN bronze_events AS bronze USING (id)
GROUP BY id
HAVING count(*) > 1 OR bool_or(source IS DISTINCT FROM bronze)
