SELECT
    platform,
    sum(revenue_generated)::DECIMAL(22, 2) AS platform_revenue,
    round(100 * sum(engagement_rate) / count(engagement_rate)) / 100 AS avg_platform_engagement,
    count(DISTINCT influencer_id) AS influencer_count
FROM partnered_measurements
GROUP BY ALL
