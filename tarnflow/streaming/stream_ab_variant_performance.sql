SELECT * EXCLUDE (sort_rank)
FROM (${ab_variant_performance})
