SELECT user_id, total_events, unique_event_types, days_active, user_lifespan_days
FROM (${user_features})
