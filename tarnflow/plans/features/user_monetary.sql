SELECT user_id, total_value, avg_event_value, revenue_per_event
FROM (${user_features})
