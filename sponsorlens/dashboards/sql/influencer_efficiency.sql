SELECT
    influencer_id,
    round(10000 * sum(revenue_generated) / nullif(sum(engagement), 0)) / 1e4
        AS revenue_per_engagement,
    round(1e4 * sum(engagement) / nullif(sum(followers_count), 0)) / 1e4 AS engagement_per_follower
FROM partnered_measurements
GROUP BY ALL
