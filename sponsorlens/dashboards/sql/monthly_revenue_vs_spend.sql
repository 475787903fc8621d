WITH months AS (
    SELECT
        strftime(date, '%Y-%m') AS month,
        sum(proxy_revenue)::BIGINT AS total_revenue,
        sum(campaign_budget)::DECIMAL(22, 2) AS marketing_spend
    FROM partnered_measurements
    GROUP BY ALL
)
SELECT *, round(avg(100 * total_revenue) OVER recent) / 100 AS revenue_stability_index
FROM months
WINDOW recent AS (ORDER BY month NULLS FIRST ROWS 2 PRECEDING)
