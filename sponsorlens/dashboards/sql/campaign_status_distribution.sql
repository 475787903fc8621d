SELECT campaign_status, count(*) AS campaign_count
FROM (SELECT DISTINCT campaign_id, campaign_status FROM partnered_measurements)
GROUP BY ALL
