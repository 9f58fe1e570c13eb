SELECT user_id, events_per_day, sessions_per_day
FROM (${user_features})
