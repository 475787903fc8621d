SELECT campaign_id, revenue_per_campaign AS total_revenue
FROM campaign_revenue_and_conversion
ORDER BY total_revenue DESC, campaign_id
LIMIT 10
