WITH per_campaign AS (
    SELECT
        campaign_id, influencer_id, campaign_budget,
        industry, platform, campaign_type, high_engagement_flag,
        sum(revenue_generated) AS earned
    FROM partnered_measurements
    GROUP BY ALL
)
SELECT
    lpad(bin(15 - grouping(industry, platform, campaign_type, high_engagement_flag)), 4, '0')
        AS slice,
    industry, platform, campaign_type, high_engagement_flag,
    count(*) AS campaigns,
    count(DISTINCT influencer_id) AS influencers,
    sum(earned)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(campaign_budget), 0)::DECIMAL(22, 2) AS budget,
    round(1000000 * (revenue - budget) / nullif(100 * budget, 0)) / 100 AS roi_pct
FROM per_campaign
GROUP BY CUBE (industry, platform, campaign_type, high_engagement_flag)
HAVING count(*) > 0
