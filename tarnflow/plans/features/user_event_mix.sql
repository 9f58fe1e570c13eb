SELECT user_id, purchase_events, wishlist_events, rating_events
FROM (${user_features})
