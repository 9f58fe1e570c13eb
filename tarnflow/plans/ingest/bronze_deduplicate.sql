SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM bronze_events
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ts DESC, user_id DESC, event_type DESC, payload DESC, metadata DESC, user_attributes DESC
) = 1
