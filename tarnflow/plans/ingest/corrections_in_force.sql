SELECT DISTINCT ON (id) * EXCLUDE (corrected_at)
FROM event_corrections
ORDER BY correction_id DESC
