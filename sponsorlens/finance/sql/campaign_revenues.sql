-- Every campaign with its revenue, 0 if it was never measured.
SELECT campaign.*, coalesce(sum(revenue_generated), 0)::DECIMAL(22, 2) AS revenue
FROM clean_campaigns AS campaign
LEFT JOIN clean_measurements USING (campaign_id)
GROUP BY ALL
