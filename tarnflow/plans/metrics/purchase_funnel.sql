WITH events AS (
    SELECT metadata_session_id AS session, ts, id, event_type, metadata_ab_variant AS variant
    FROM (${gold_events})
    WHERE session IS NOT NULL AND ts IS NOT NULL
), views AS (
    SELECT session, variant, ts, id, NULL::DOUBLE AS seconds FROM events WHERE event_type = 'page_view'
    QUALIFY row_number() OVER (PARTITION BY session ORDER BY ts, id, variant NULLS LAST) = 1
), carts AS (
    SELECT session, p.variant, e.ts, e.id, (epoch_us(e.ts) - epoch_us(p.ts)) / 1e6 AS seconds
    FROM events e JOIN views p USING (session)
    WHERE event_type = 'add_to_cart' AND (e.ts, e.id) > (p.ts, p.id)
    QUALIFY row_number() OVER (PARTITION BY session ORDER BY e.ts, e.id) = 1
), purchases AS (
    SELECT session, p.variant, e.ts, e.id, (epoch_us(e.ts) - epoch_us(p.ts)) / 1e6 AS seconds
    FROM events e JOIN carts p USING (session)
    WHERE event_type = 'purchase' AND (e.ts, e.id) > (p.ts, p.id)
    QUALIFY row_number() OVER (PARTITION BY session ORDER BY e.ts, e.id) = 1
), arrivals AS (
    SELECT 1 AS reached, * FROM views UNION ALL SELECT 2, * FROM carts UNION ALL SELECT 3, * FROM purchases
)
SELECT
    variant,
    step,
    event_type,
    count(*) FILTER (reached = step) AS sessions,
    sessions / nullif(count(*) FILTER (reached = step - 1), 0) AS conversion,
    median(seconds) FILTER (reached = step) AS median_seconds
FROM arrivals, (VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'purchase')) steps (step, event_type)
GROUP BY variant, step, event_type
