WITH latest AS (
    SELECT DISTINCT ON (user_id) tier, mrr FROM (${subscriptions}) ORDER BY ts DESC, id DESC, tier DESC, mrr DESC
)
SELECT
    tier,
    count(*) AS users,
    count(*) FILTER (mrr > 0) AS paying_users,
    sum(mrr) AS total_mrr,
    avg(mrr) AS avg_mrr_per_user
FROM latest
GROUP BY tier
