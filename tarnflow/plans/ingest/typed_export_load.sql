WITH typed AS (
    SELECT
        *,
        try_cast(regexp_extract(id, '^ *([+-]?\d+) *\z', 1) AS BIGINT) AS typed_id,
        try_cast(
            regexp_extract(ts, '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?) *\z', 1) AS TIMESTAMP
        ) AS parsed_ts,
        if(year(parsed_ts) >= 1, parsed_ts, NULL) AS typed_ts,
        list_filter(
            [payload, metadata, user_attributes],
            lambda document: document IS NOT NULL AND try(json_type(document)) IS DISTINCT FROM 'OBJECT'
        ) AS bad_documents
    FROM exported_events
)
SELECT
    row_id,
    file_name,
    CASE
        WHEN id IS NOT NULL AND typed_id IS NULL THEN 'bad_id'
        WHEN ts IS NOT NULL AND typed_ts IS NULL THEN 'bad_ts'
        WHEN len(bad_documents) > 0 THEN 'bad_json'
        ELSE 'loaded'
    END AS status,
    typed_id AS id,
    typed_ts AS ts
FROM typed
