-- The business measures of a table named grouped_events: gold rows with a further column, grp.
SELECT
    grp,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    count(DISTINCT metadata_session_id) AS sessions,
    sum(payload_value) AS value,
    sum(user_attributes_mrr_value) AS mrr,
    avg(user_attributes_mrr_value) AS mean_mrr,
    round(value * 100 / count(payload_value)) / 100 AS rounded_value,
    round(mrr * 100 / count(user_attributes_mrr_value)) / 100 AS rounded_mrr,
    round(sum(payload_duration_ms) * 100 / count(payload_duration_ms)) / 100 AS rounded_duration
FROM grouped_events
GROUP BY grp
