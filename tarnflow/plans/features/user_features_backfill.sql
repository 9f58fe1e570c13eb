WITH dated_events AS (
    SELECT *
    FROM (${gold_events})
    JOIN unnest(['2023-11-01', '2023-12-01', '2024-01-01', '2024-02-01']::DATE[]) AS dates (run_date) ON ts < run_date
)
SELECT * FROM (${features_by_run_date})
