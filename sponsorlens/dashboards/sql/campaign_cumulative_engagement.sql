WITH calendar AS (
    SELECT
        campaign_id,
        min(date) + unnest(range(coalesce(max(date) - min(date), 0) + 1))::INTEGER AS date
    FROM partnered_measurements
    GROUP BY campaign_id
)
SELECT DISTINCT
    campaign_id,
    date AS day_date,
    coalesce(sum(engagement) OVER so_far, 0)::BIGINT AS cumulative_engagement
FROM calendar
LEFT JOIN partnered_measurements USING (campaign_id, date)
WINDOW so_far AS (PARTITION BY campaign_id ORDER BY date)
