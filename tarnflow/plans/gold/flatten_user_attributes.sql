SELECT id, COLUMNS('^user_attributes_')
FROM (${gold_events})
