SELECT id, user_id, event_type, ts
FROM bronze_events
