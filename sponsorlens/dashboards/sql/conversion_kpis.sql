WITH totals AS (
    SELECT
        sum(conversions) AS converted,
        sum(clicks) AS clicked,
        100 * sum(campaign_budget) AS spend_cents,
        100 * sum(revenue_generated) AS revenue_cents
    FROM vw_campaign_effectiveness
)
SELECT
    converted::BIGINT AS total_conversions,
    clicked::BIGINT AS total_clicks,
    round(1e4 * converted / nullif(clicked, 0)) / 100 AS overall_conversion_rate_pct,
    round(spend_cents / nullif(converted, 0)) / 100 AS cost_per_conversion,
    round(1e4 * (clicked - converted) / nullif(clicked, 0)) / 100 AS conversion_waste_ratio_pct,
    round(revenue_cents / nullif(clicked, 0)) / 100 AS revenue_per_click_power,
    round(converted * revenue_cents::HUGEINT / nullif(clicked, 0)) / 100
        AS conversion_leverage_index
FROM totals
