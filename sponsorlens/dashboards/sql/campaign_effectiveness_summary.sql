SELECT
    count(DISTINCT campaign_id) AS total_campaigns,
    sum(revenue_generated)::DECIMAL(22, 2) AS total_revenue,
    round(100 * sum(roi_ratio) / count(roi_ratio)) / 100 AS avg_roi,
    round(100 * sum(conversion_rate_pct) / count(conversion_rate_pct)) / 100 AS avg_conversion_rate,
    round(1e4 * count(DISTINCT campaign_id) FILTER (roi_ratio < 1) / nullif(total_campaigns, 0))
        / 100 AS loss_campaign_pct,
    round(1e4 * count(DISTINCT campaign_id) FILTER (roi_ratio >= 1.5) / nullif(total_campaigns, 0))
        / 100 AS high_performer_pct
FROM vw_campaign_effectiveness
