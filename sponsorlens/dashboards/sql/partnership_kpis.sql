SELECT
    count(DISTINCT brand_id) FILTER (revenue_generated > 0) AS total_active_brands,
    round(1e4 * count_if(is_repeat_brand = 'Yes') / nullif(count(*), 0)) / 100
        AS repeat_brand_campaign_rate,
    round(1e4 * count(DISTINCT influencer_id) FILTER (engagement_rate > 8)
          / nullif(count(DISTINCT influencer_id), 0)) / 100 AS top_influencer_engagement_pct,
    round(100 * sum(engagement_rate) / count(engagement_rate)) / 100 AS avg_engagement_rate,
    round(1000000 * max(brand_revenue) / nullif(100 * sum(revenue_generated), 0)) / 100
        AS top_brand_rev_pct
FROM (
    SELECT *, sum(revenue_generated) OVER (PARTITION BY brand_id) AS brand_revenue
    FROM partnered_measurements
)
