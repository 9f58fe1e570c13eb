WITH fields AS (
    SELECT
        field,
        filled,
        regexp_extract(field, '^(payload|metadata|user_attributes)') AS document,
        '/' || field[len(document) + 2:] AS path
    FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (id, user_id, event_type, ts))) FROM (${gold_events}))
          ON COLUMNS(*) INTO NAME field VALUE filled)
), documents AS (
    SELECT document, text, try(json_type(text)) IS NOT DISTINCT FROM 'OBJECT' AS is_object
    FROM bronze_events UNPIVOT INCLUDE NULLS (text FOR document IN (payload, metadata, user_attributes))
)
SELECT
    field,
    count(is_object) FILTER (text IS NULL) AS null_document,
    count(text) FILTER (NOT is_object) AS bad_document,
    count(*) FILTER (is_object AND try(json_extract_string(text, path)) IS NULL) AS absent,
    count(*) FILTER (is_object AND try(json_extract_string(text, path)) IS NOT NULL) - filled AS unusable,
    filled
FROM fields
LEFT JOIN documents USING (document)
GROUP BY field, filled
