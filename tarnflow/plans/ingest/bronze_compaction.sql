SELECT * FROM (${incremental_sync}) ANTI JOIN event_corrections USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id) FROM (${corrections_in_force})
