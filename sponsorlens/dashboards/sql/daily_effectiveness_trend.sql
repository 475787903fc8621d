WITH days AS (
    SELECT
        date,
        sum(revenue_generated) AS revenue,
        lag(revenue) OVER (ORDER BY date NULLS FIRST) AS previous,
        sum(conversions) AS converted,
        sum(clicks) AS clicked
    FROM vw_campaign_effectiveness
    GROUP BY date
)
SELECT
    date,
    revenue::DECIMAL(22, 2) AS daily_revenue,
    round(1000000 * (revenue - previous) / nullif(100 * previous, 0)) / 100
        AS revenue_mom_growth_pct,
    round(1e4 * converted / nullif(clicked, 0)) / 100 AS daily_conversion_rate_pct
FROM days
