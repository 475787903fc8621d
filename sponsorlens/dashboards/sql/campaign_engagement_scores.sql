SELECT
    campaign_id,
    sum(impressions)::BIGINT AS total_reach,
    sum(engagement)::BIGINT AS total_engagement,
    round(1e4 * (total_engagement + 2 * sum(conversions)) / nullif(100 * sum(campaign_budget), 0))
        / 100 AS cost_effectiveness_score
FROM partnered_measurements
GROUP BY campaign_id
