SELECT user_id, days_since_last_event, account_age_days, prev_purchase_count, mrr_value
FROM (${user_features})
