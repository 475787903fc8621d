SELECT
    sum(impressions)::BIGINT AS total_campaign_reach,
    sum(engagement)::BIGINT AS total_user_engagement,
    round(1e4 * total_user_engagement / nullif(total_campaign_reach, 0)) / 100
        AS engagement_effectiveness_pct,
    round(100 * sum(campaign_budget) / nullif(sum(clicks), 0)) / 100 AS cost_per_click,
    round(1e4 * count(DISTINCT influencer_id) FILTER (engagement / nullif(impressions, 0) > 0.05)
          / nullif(count(DISTINCT influencer_id), 0)) / 100 AS high_impact_influencer_pct,
    round(1e4 * (total_user_engagement + 2 * sum(conversions)) / nullif(total_campaign_reach, 0))
        / 1e4 AS traffic_quality_index,
    round(1e4 * sum(conversions) / nullif(total_user_engagement, 0)) / 1e4 AS conversion_depth_score
FROM partnered_measurements
