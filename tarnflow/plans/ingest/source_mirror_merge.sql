SELECT
    source_events.*,
    CASE WHEN bronze_rows IS NULL THEN 'kept' WHEN bronze_rows = 0 THEN 'inserted' ELSE 'replaced' END AS action
FROM source_events
LEFT JOIN (${sync_reconciliation}) USING (id)
