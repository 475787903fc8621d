-- Every day that a campaign is booked for, with the revenue measured on it.
WITH calendar AS (
    SELECT
        campaign_id,
        influencer_id,
        campaign_start_date
            + unnest(range(greatest(campaign_end_date - campaign_start_date, 0) + 1))::INTEGER
            AS date
    FROM clean_campaigns
)
SELECT campaign_id, influencer_id, date AS day_date, coalesce(sum(revenue_generated), 0) AS revenue
FROM calendar
LEFT JOIN clean_measurements USING (campaign_id, date)
GROUP BY ALL
