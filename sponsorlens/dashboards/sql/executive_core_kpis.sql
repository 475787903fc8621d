SELECT
    sum(revenue_generated)::DECIMAL(22, 2) AS total_revenue,
    count(DISTINCT campaign_id) AS total_campaigns,
    sum(DISTINCT campaign_budget)::DECIMAL(22, 2) AS total_investment,
    round(1000000 * (total_revenue - total_investment) / nullif(100 * total_investment, 0)) / 100
        AS overall_roi_pct,
    count(DISTINCT influencer_id) AS influencer_network,
    (SELECT round(1e4 * count_if(is_repeat_brand = 'Yes') / count(*)) / 100 FROM clean_campaigns)
        AS brand_retention_pct
FROM partnered_measurements
