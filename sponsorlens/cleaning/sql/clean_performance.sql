SELECT
    measurement.*,
    if(revenue_generated > campaign_budget, 'High', 'Low') AS roi_flag,
    if(revenue_generated < 0, 'Yes', 'No') AS revenue_anomaly,
    if([likes, comments, shares] = [0, 0, 0], 'Yes', 'No') AS zero_engagement_flag
FROM clean_measurements AS measurement
LEFT JOIN clean_campaigns USING (campaign_id)
