WITH totals AS (
    SELECT
        sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks,
        sum(engagement)::BIGINT AS engagements,
        sum(conversions)::BIGINT AS conversions
    FROM partnered_measurements
)
SELECT
    *,
    round(1e4 * (clicks - conversions) / nullif(clicks, 0)) / 100 AS funnel_leakage_pct,
    round(1e4 * conversions / nullif(engagements, 0)) / 1e4 AS engagement_conversion_strength
FROM totals
