SELECT
    influencer_name,
    round(1000000 * sum(engagement_rate) / count(engagement_rate)) / 1e6 AS avg_engagement
FROM partnered_measurements
GROUP BY ALL
ORDER BY avg_engagement DESC NULLS LAST, influencer_name NULLS FIRST
LIMIT 10
