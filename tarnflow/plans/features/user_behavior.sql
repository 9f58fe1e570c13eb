SELECT user_id, total_sessions, avg_session_duration_ms, max_session_duration_ms, device_types_used
FROM (${user_features})
