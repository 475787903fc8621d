SELECT
    campaign_id,
    round(100 * spend / converted) / 100 AS cost_per_conversion,
    round(1e4 * converted / engaged) / 1e4 AS conversion_depth_score
FROM converting_campaigns
