WITH events AS (
    SELECT
        user_id,
        date_trunc('week', ts)::DATE AS week,
        ts::DATE - user_attributes_signup_days_ago AS signup,
        count(*) OVER (PARTITION BY user_id, signup) AS votes
    FROM (${gold_events})
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND user_attributes_signup_days_ago BETWEEN 0 AND 36500
), users AS (
    SELECT user_id, date_trunc('week', first(signup ORDER BY votes DESC, signup))::DATE AS signup_week
    FROM events
    GROUP BY user_id
)
SELECT
    signup_week,
    ((week - signup_week) // 7)::INTEGER AS week_number,
    count(DISTINCT user_id) AS active_users,
    cohort_users,
    active_users / cohort_users AS retention
FROM events
JOIN (SELECT *, count(*) OVER (PARTITION BY signup_week) AS cohort_users FROM users) USING (user_id)
WHERE week >= signup_week
GROUP BY signup_week, week, cohort_users
