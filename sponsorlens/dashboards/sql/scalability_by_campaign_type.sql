SELECT
    campaign_type,
    round(100 * sum(proxy_revenue) / count(DISTINCT campaign_id)) / 100 AS scalability_score
FROM partnered_measurements
WHERE campaign_type IS NOT NULL
GROUP BY ALL
