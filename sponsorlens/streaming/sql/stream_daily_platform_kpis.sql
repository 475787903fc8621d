SELECT
    date,
    platform,
    count(*) AS measurements,
    sum(revenue_generated)::DECIMAL(22, 2) AS revenue,
    sum(impressions)::BIGINT AS reach,
    sum(engagement)::BIGINT AS engagement,
    round(1e4 * sum(conversions) / nullif(sum(clicks), 0)) / 100 AS conversion_rate_pct
FROM partnered_measurements
GROUP BY ALL
