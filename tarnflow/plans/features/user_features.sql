WITH dated_events AS (SELECT *, DATE '2024-02-01' AS run_date FROM (${gold_events}))
SELECT * EXCLUDE (run_date) FROM (${features_by_run_date})
