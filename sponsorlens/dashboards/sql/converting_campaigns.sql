-- Campaign totals over the measurements that have both conversions and engagement.
SELECT
    campaign_id,
    sum(campaign_budget) AS spend,
    sum(conversions) AS converted,
    sum(engagement) AS engaged
FROM partnered_measurements
WHERE least(conversions, engagement) > 0
GROUP BY ALL
