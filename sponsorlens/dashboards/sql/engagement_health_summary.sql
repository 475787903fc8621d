SELECT
    count(DISTINCT campaign_id) AS total_campaigns,
    sum(engagement)::BIGINT AS total_engagement,
    sum(impressions)::BIGINT AS total_reach,
    round(1e4 * total_engagement / nullif(total_reach, 0)) / 100 AS engagement_effectiveness_pct,
    round(1e6 * (total_engagement + 2 * sum(conversions)) / nullif(100 * sum(campaign_budget), 0))
        / 100 AS avg_cost_effectiveness_score,
    round(1e4 * count(DISTINCT campaign_id)
              FILTER (100 * engagement / nullif(100 * campaign_budget, 0) > 0.75)
          / nullif(total_campaigns, 0)) / 100 AS high_efficiency_campaign_pct
FROM partnered_measurements
