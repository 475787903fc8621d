SELECT
    campaign_type,
    round(1e4 * sum(engagement) / nullif(sum(impressions), 0)) / 1e4 AS engagement_per_impression
FROM partnered_measurements
WHERE campaign_type !~ '^ *$'
GROUP BY ALL
