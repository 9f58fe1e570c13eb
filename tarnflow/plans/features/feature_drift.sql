WITH dated_events AS (
    SELECT *, DATE '2024-01-25' AS run_date FROM (${gold_events})
    UNION ALL
    SELECT *, DATE '2024-02-01' FROM (${gold_incremental_refresh})
), features AS (
    SELECT run_date = DATE '2024-02-01' AS is_after, COLUMNS(* EXCLUDE (run_date, user_id))::DOUBLE
    FROM (${features_by_run_date})
    WHERE user_id IS NOT NULL
    -- A row of nulls keeps every feature in the report when there are no users.
    UNION ALL BY NAME SELECT NULL AS is_after
)
SELECT
    feature,
    avg(value) FILTER (NOT is_after) AS mean_before,
    stddev_pop(value) FILTER (NOT is_after) AS deviation_before,
    avg(value) FILTER (is_after) AS mean_after,
    stddev_pop(value) FILTER (is_after) AS deviation_after,
    (mean_after - mean_before) / nullif(deviation_before, 0) AS shift
FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_after))))
GROUP BY feature
