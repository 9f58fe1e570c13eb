-- Each user's most frequent categories in a table named dated_events: gold rows with a further column, run_date.
WITH counts AS (
    SELECT run_date, user_id, attribute, value, count(value) AS uses
    FROM dated_events UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        user_attributes_tier, user_attributes_country, metadata_ab_variant, payload_device_type, metadata_source
    ))
    GROUP BY run_date, user_id, attribute, value
    QUALIFY row_number() OVER (PARTITION BY run_date, user_id, attribute ORDER BY uses DESC, value) = 1
)
SELECT
    run_date,
    user_id,
    min(value) FILTER (attribute = 'user_attributes_tier') AS user_tier,
    min(value) FILTER (attribute = 'user_attributes_country') AS user_country,
    min(value) FILTER (attribute = 'metadata_ab_variant') AS ab_variant,
    min(value) FILTER (attribute = 'payload_device_type') AS primary_device,
    min(value) FILTER (attribute = 'metadata_source') AS primary_source
FROM counts
GROUP BY ALL
