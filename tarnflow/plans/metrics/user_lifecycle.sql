WITH grouped_events AS (SELECT *, user_age_cohort AS grp FROM (${cohort_events}))
SELECT
    grp AS user_age_cohort,
    users AS unique_users,
    rounded_mrr AS avg_mrr,
    events AS total_events,
    sessions AS total_sessions,
    rounded_value AS avg_event_value,
    list_position(['0-7 days', '8-30 days', '31-90 days', '90+ days'], grp)::BIGINT AS sort_rank
FROM (${group_measures})
