SELECT
    *,
    CASE WHEN revenue_generated < 0 THEN 'negative_revenue'
         WHEN revenue_generated > 0 AND impressions = 0 THEN 'revenue_without_impressions'
         END AS issue
FROM clean_performance
WHERE issue IS NOT NULL
