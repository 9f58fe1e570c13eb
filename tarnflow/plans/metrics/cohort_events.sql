WITH cohorts (user_age_cohort, first_day, last_day) AS (
    VALUES ('0-7 days', NULL, 7), ('8-30 days', 8, 30), ('31-90 days', 31, 90), ('90+ days', 91, NULL)
)
SELECT gold.*, user_age_cohort
FROM (SELECT *, user_attributes_signup_days_ago AS age FROM (${gold_events})) AS gold
JOIN cohorts ON age BETWEEN coalesce(first_day, age) AND coalesce(last_day, age)
