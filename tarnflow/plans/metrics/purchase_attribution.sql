WITH gold AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number FROM (${gold_events})
), credited AS (
    SELECT
        p.user_id,
        p.payload_value,
        first(t.payload_referrer ORDER BY t.ts, t.id, t.payload_referrer) AS first_touch,
        last(t.payload_referrer ORDER BY t.ts, t.id, t.payload_referrer) AS last_touch
    FROM gold p
    LEFT JOIN (SELECT * FROM gold WHERE payload_referrer != 'direct') t
        ON t.user_id = p.user_id AND t.ts >= p.ts - INTERVAL 720 HOUR AND t.ts <= p.ts
    WHERE p.event_type = 'purchase'
    GROUP BY p.number, p.user_id, p.payload_value
)
SELECT
    model,
    referrer,
    count(*) AS purchases,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(payload_value), 0) AS total_value
FROM credited UNPIVOT INCLUDE NULLS (referrer FOR model IN (first_touch, last_touch))
GROUP BY model, referrer
