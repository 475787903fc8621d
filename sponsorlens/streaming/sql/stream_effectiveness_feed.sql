SELECT * FROM vw_campaign_effectiveness
