WITH steps AS (
    SELECT *, lag(tier) OVER history AS from_tier, mrr - lag(mrr) OVER history AS step
    FROM (${subscriptions})
    WHERE tier IN ('free', 'starter', 'pro', 'enterprise')
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, id, tier, mrr)
)
SELECT
    date_trunc('month', ts)::DATE AS change_month,
    from_tier,
    tier AS to_tier,
    count(*) AS changes,
    count(DISTINCT user_id) AS users,
    sum(step) AS mrr_change
FROM steps
WHERE from_tier != tier
GROUP BY ALL
