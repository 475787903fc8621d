SELECT
    date,
    sum(engagement)::BIGINT AS total_engagement,
    sum(impressions)::BIGINT AS total_reach,
    round(1e4 * total_engagement / nullif(total_reach, 0)) / 100 AS engagement_effectiveness_pct
FROM partnered_measurements
GROUP BY date
