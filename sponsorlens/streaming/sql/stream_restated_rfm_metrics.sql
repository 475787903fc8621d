SELECT
    campaign_id,
    (max(max(date)) OVER () + 1 - max(date))::INTEGER AS recency,
    count(*) AS frequency,
    sum(revenue_generated)::DECIMAL(22, 2) AS monetary,
    count(update_id) AS restated
FROM restated_measurements
GROUP BY campaign_id
QUALIFY campaign_id IS NOT NULL
