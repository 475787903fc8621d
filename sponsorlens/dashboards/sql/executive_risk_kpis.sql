WITH figures AS (
    SELECT
        max(campaign_revenue) AS top_revenue,
        sum(revenue_generated) AS revenue,
        nullif(count(DISTINCT campaign_id), 0) AS measured,
        count(DISTINCT campaign_id) FILTER (revenue_generated = 0) AS failing,
        count(DISTINCT campaign_id) FILTER (revenue_generated > 0) AS earning,
        sum(DISTINCT campaign_budget) FILTER (lower(campaign_status) IN ('cancelled', 'paused'))
            AS stopped,
        count(DISTINCT brand_id) * count(DISTINCT influencer_id) AS pairings
    FROM (
        SELECT *, sum(revenue_generated) OVER (PARTITION BY campaign_id) AS campaign_revenue
        FROM partnered_measurements
    )
)
SELECT
    round(1000000 * top_revenue / nullif(100 * revenue, 0)) / 100 AS revenue_concentration_percent,
    round(1e4 * failing / measured) / 100 AS campaign_failure_ratio,
    round(1e4 * earning / measured) / 100 AS revenue_coverage_index,
    stopped::DECIMAL(22, 2) AS capital_exposed,
    round(100 * pairings / measured) / 100 AS business_scalability_score
FROM figures
