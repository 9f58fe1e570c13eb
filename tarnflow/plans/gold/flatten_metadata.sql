SELECT id, COLUMNS('^metadata_')
FROM (${gold_events})
