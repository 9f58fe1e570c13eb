-- The gold rows of a table or common table expression named raw_events.
WITH texts AS (
    SELECT
        id, user_id, event_type, ts,
        try(json_extract_string(payload, [
            '/page', '/duration_ms', '/value', '/device_type', '/referrer', '/session_number',
            '/previous_purchase_count'
        ])) AS p,
        try(json_extract_string(metadata, [
            '/source', '/country', '/session_id', '/ab_variant', '/user_tier', '/days_since_signup'
        ])) AS m,
        try(json_extract_string(user_attributes, ['/tier', '/signup_days_ago', '/country', '/mrr_value'])) AS u,
        list_transform(
            [p[2], p[3], p[6], p[7], m[6], u[2], u[4]],
            lambda text: regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *\z', 1)
        ) AS numbers
    FROM raw_events
)
SELECT
    id, user_id, event_type, ts,
    p[1] AS payload_page,
    try(numbers[1]::INTEGER) AS payload_duration_ms,
    try(numbers[2]::DECIMAL(10, 2)) AS payload_value,
    p[4] AS payload_device_type,
    p[5] AS payload_referrer,
    try(numbers[3]::INTEGER) AS payload_session_number,
    try(numbers[4]::INTEGER) AS payload_previous_purchase_count,
    m[1] AS metadata_source,
    m[2] AS metadata_country,
    m[3] AS metadata_session_id,
    m[4] AS metadata_ab_variant,
    m[5] AS metadata_user_tier,
    try(numbers[5]::INTEGER) AS metadata_days_since_signup,
    u[1] AS user_attributes_tier,
    try(numbers[6]::INTEGER) AS user_attributes_signup_days_ago,
    u[3] AS user_attributes_country,
    try(numbers[7]::DECIMAL(10, 2)) AS user_attributes_mrr_value
FROM texts
