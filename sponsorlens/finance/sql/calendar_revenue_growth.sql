WITH dated AS (
    SELECT date_trunc('month', date)::DATE AS start, revenue_generated
    FROM vw_campaign_effectiveness
),
calendar AS (
    SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE AS start
    FROM dated
),
months AS (
    SELECT
        start,
        coalesce(sum(revenue_generated), 0)::DECIMAL(22, 2) AS revenue,
        lag(revenue, 1) OVER (ORDER BY start) AS last_month,
        lag(revenue, 12) OVER (ORDER BY start) AS last_year
    FROM calendar
    LEFT JOIN dated USING (start)
    GROUP BY start
)
SELECT
    strftime(start, '%Y-%m') AS month,
    revenue,
    round(1000000 * (revenue - last_month) / nullif(100 * last_month, 0)) / 100 AS mom_growth_pct,
    round(1000000 * (revenue - last_year) / nullif(100 * last_year, 0)) / 100 AS yoy_growth_pct,
    (sum(revenue) OVER (PARTITION BY year(start) ORDER BY start))::DECIMAL(22, 2) AS ytd_revenue
FROM months
