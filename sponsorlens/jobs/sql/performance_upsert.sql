SELECT
    merged.* EXCLUDE (update_id),
    if(revenue_generated > campaign_budget, 'High', 'Low') AS roi_flag,
    if(revenue_generated < 0, 'Yes', 'No') AS revenue_anomaly,
    if([likes, comments, shares] = [0, 0, 0], 'Yes', 'No') AS zero_engagement_flag,
    update_id,
    CASE WHEN update_id IS NULL THEN 'untouched'
         WHEN performance_id IN (SELECT performance_id FROM performance) THEN 'updated'
         ELSE 'inserted' END AS outcome
FROM restated_measurements AS merged
LEFT JOIN clean_campaigns USING (campaign_id)
