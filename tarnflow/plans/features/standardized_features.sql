SELECT
    user_id,
    coalesce(
        (COLUMNS(* EXCLUDE (user_id)) - avg(COLUMNS(* EXCLUDE (user_id))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (user_id))) OVER (), 0),
        0
    )
FROM (${user_features})
WHERE user_id IS NOT NULL
