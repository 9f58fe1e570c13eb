SELECT user_id, [*COLUMNS(* EXCLUDE (user_id))]::DOUBLE[] AS vector
FROM (${user_features})
