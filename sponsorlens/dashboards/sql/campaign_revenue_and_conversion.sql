SELECT
    campaign_id,
    campaign_budget,
    sum(revenue_generated)::DECIMAL(22, 2) AS revenue_per_campaign,
    round(1e4 * sum(conversions) / nullif(sum(clicks), 0)) / 100 AS conversion_efficiency_pct
FROM vw_campaign_effectiveness
GROUP BY ALL
