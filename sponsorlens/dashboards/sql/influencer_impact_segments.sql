WITH per_influencer AS (
    SELECT sum(engagement) / nullif(sum(impressions), 0) >= 0.08 AS is_high
    FROM partnered_measurements
    GROUP BY influencer_id
)
SELECT if(is_high, 'High Impact', 'Others') AS influencer_segment, count(*) AS influencer_count
FROM per_influencer
GROUP BY ALL
