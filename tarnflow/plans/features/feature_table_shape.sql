SELECT count(*) AS user_count, 43 AS feature_count
FROM (SELECT DISTINCT user_id FROM bronze_events)
