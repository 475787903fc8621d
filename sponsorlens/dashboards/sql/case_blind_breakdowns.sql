WITH stacked AS (
    SELECT
        *,
        unnest(['campaign_status', 'platform', 'campaign_type']) AS dimension,
        unnest([campaign_status, platform, campaign_type]) AS spelling
    FROM partnered_measurements
),
counted AS (
    SELECT *, count(DISTINCT campaign_id) OVER (PARTITION BY dimension, spelling) AS uses
    FROM stacked
    WHERE spelling IS NOT NULL OR dimension != 'campaign_type'
)
SELECT
    dimension,
    first(spelling ORDER BY uses DESC, spelling) AS label,
    count(DISTINCT campaign_id) AS campaign_count,
    count(DISTINCT influencer_id) AS influencer_count,
    sum(revenue_generated)::DECIMAL(22, 2) AS revenue,
    round(100 * sum(engagement_rate) / nullif(count(engagement_rate), 0)) / 100
        AS avg_engagement_rate,
    CASE WHEN dimension != 'campaign_type' OR label !~ '^ *$'
         THEN round(1e4 * sum(engagement) / nullif(sum(impressions), 0)) / 1e4
         END AS engagement_per_impression,
    round(5000 * sum(conversions) / campaign_count) / 100 AS scalability_score
FROM counted
GROUP BY dimension, lower(strip_accents(spelling))
