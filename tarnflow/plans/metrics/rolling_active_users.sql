WITH activity AS (
    SELECT user_id, ts::DATE AS day, count(*) AS events, min(ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM bronze_events
    WHERE ts IS NOT NULL
    GROUP BY user_id, day
)
SELECT
    event_date,
    (sum(events) FILTER (day = event_date))::BIGINT AS total_events,
    count(user_id) FILTER (first_day = event_date) AS new_users,
    count(DISTINCT user_id) FILTER (day = event_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d
FROM (SELECT DISTINCT day AS event_date FROM activity)
JOIN activity ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date
