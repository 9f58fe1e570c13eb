WITH grouped_events AS (SELECT *, user_attributes_tier AS grp FROM (${gold_events}))
SELECT
    grp AS tier,
    users AS unique_users,
    mrr AS total_mrr,
    mean_mrr AS avg_mrr_per_user,
    events AS total_events,
    rank() OVER (ORDER BY mrr DESC NULLS LAST) AS sort_rank
FROM (${group_measures})
