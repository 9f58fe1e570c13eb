SELECT
    user_age_cohort,
    row_number() OVER (PARTITION BY user_age_cohort ORDER BY count(DISTINCT user_id) DESC, payload_page)::INTEGER
        AS page_rank,
    payload_page AS page,
    count(DISTINCT user_id) AS unique_users,
    count(*) AS total_events
FROM (${cohort_events})
WHERE payload_page IS NOT NULL
GROUP BY user_age_cohort, payload_page
QUALIFY page_rank <= 10
