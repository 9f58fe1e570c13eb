SELECT id, user_id, user_attributes_signup_days_ago, user_age_cohort
FROM (${cohort_events})
