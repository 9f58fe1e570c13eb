SELECT id, COLUMNS('^payload_')
FROM (${gold_events})
