SELECT user_id, ts, id, user_attributes_tier AS tier, user_attributes_mrr_value AS mrr
FROM (${gold_events})
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND tier IS NOT NULL AND mrr IS NOT NULL
