WITH users (user_id, tier, country, variant, device, source) AS (
    SELECT * FROM (${user_modal_categories}) WHERE user_id IS NOT NULL
)
SELECT
    family,
    category,
    count(*) AS users,
    count(*) / (SELECT count(*) FROM users) AS user_share,
    CASE WHEN list_contains(MAP {
        'tier': ['free', 'starter', 'pro', 'enterprise'],
        'country': ['AU', 'BR', 'CA', 'DE', 'FR', 'GB', 'JP', 'US'],
        'variant': ['A', 'B'],
        'device': ['mobile_android', 'mobile_ios', 'tablet', 'web'],
        'source': ['api', 'email', 'mobile', 'push', 'web']
    }[family], category) THEN family || '_' || lower(category) END AS flag
FROM users UNPIVOT INCLUDE NULLS (category FOR family IN (tier, country, variant, device, source))
GROUP BY family, category
