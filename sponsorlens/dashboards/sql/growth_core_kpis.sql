WITH years AS (
    SELECT year(date) AS year, sum(proxy_revenue) AS revenue
    FROM partnered_measurements
    GROUP BY ALL
)
SELECT
    (SELECT round(1e4 * (max(revenue) - min(revenue)) / nullif(min(revenue), 0)) / 100 FROM years)
        AS revenue_growth_yoy_pct,
    (SELECT arg_max(revenue, year)::BIGINT FROM years) AS ytd_revenue,
    round(100 * sum(campaign_budget) / nullif(count(DISTINCT month(date)), 0)) / 100
        AS avg_monthly_marketing_spend
FROM partnered_measurements
