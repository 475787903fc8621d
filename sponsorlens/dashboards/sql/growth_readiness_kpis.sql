WITH figures AS (
    SELECT
        nullif(count(DISTINCT campaign_id), 0) AS measured,
        count(DISTINCT campaign_id) FILTER (proxy_revenue > campaign_budget) AS sustainable,
        sum(proxy_revenue) / nullif(sum(campaign_budget), 0) AS efficiency,
        nullif(stddev_pop(campaign_budget), 0) AS budget_spread,
        stddev_pop(proxy_revenue) / nullif(avg(proxy_revenue), 0) AS volatility,
        sum(conversions) / nullif(sum(clicks), 0) AS conversion_rate,
        avg(engagement) AS mean_engagement
    FROM partnered_measurements
)
SELECT
    round(1e4 * sustainable / measured) / 100 AS sustainable_campaign_pct,
    round(efficiency / budget_spread, 2) AS cost_resilience_score,
    round(volatility, 2) AS growth_volatility_index,
    round(efficiency * conversion_rate * mean_engagement / 100, 2) AS growth_readiness_score
FROM figures
