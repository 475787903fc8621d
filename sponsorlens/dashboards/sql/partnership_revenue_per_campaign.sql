SELECT campaign_id, sum(revenue_generated)::DECIMAL(22, 2) AS revenue_per_campaign
FROM partnered_measurements
GROUP BY ALL
