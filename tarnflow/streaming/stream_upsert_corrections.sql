SELECT * FROM bronze_events ANTI JOIN event_corrections USING (id)
UNION ALL BY NAME
SELECT * FROM (${corrections_in_force})
