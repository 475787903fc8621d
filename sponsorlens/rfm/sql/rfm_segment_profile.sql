SELECT
    segment,
    count(*) AS campaigns,
    round(100 * sum(recency) / count(*)) / 100 AS avg_recency,
    round(100 * sum(frequency) / count(*)) / 100 AS avg_frequency,
    sum(monetary)::DECIMAL(22, 2) AS revenue,
    round(1000000 * revenue / nullif(100 * sum(revenue) OVER (), 0)) / 100 AS revenue_share_pct,
    coalesce(sum(campaign_budget), 0)::DECIMAL(22, 2) AS budget,
    round(10000 * revenue / nullif(100 * budget, 0)) / 100 AS roi_ratio
FROM rfm_campaign_segments
LEFT JOIN clean_campaigns USING (campaign_id)
GROUP BY segment
