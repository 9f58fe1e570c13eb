WITH keys AS (
    SELECT document, ts, unnest(list_distinct(try(json_keys(text)))) AS json_key
    FROM bronze_events UNPIVOT (text FOR document IN (payload, metadata, user_attributes))
)
SELECT
    document,
    json_key,
    count(*) AS events,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    document || '_' || json_key IN (SELECT column_name FROM (DESCRIBE ${gold_events})) AS extracted
FROM keys
GROUP BY document, json_key
