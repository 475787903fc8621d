WITH refused AS (
    SELECT
        *,
        CASE WHEN brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands)
             THEN 'unknown_brand'
             WHEN influencer_id IS NOT NULL
              AND influencer_id NOT IN (SELECT influencer_id FROM influencers)
             THEN 'unknown_influencer' END AS reason
    FROM clean_campaigns
),
children (table_name, row_id, campaign_id) AS (
    SELECT 'performance', performance_id, campaign_id FROM clean_measurements
    UNION ALL
    SELECT 'payments', payment_id, campaign_id FROM clean_payments
)
SELECT
    'campaigns' AS table_name, campaign_id AS row_id, reason,
    if(reason = 'unknown_brand', brand_id, influencer_id) AS referenced_id
FROM refused
WHERE reason IS NOT NULL
UNION ALL
SELECT table_name, row_id, if(reason IS NULL, 'unknown_campaign', 'rejected_campaign'), campaign_id
FROM children
LEFT JOIN refused USING (campaign_id)
WHERE children.campaign_id IS NOT NULL AND (refused.campaign_id IS NULL OR reason IS NOT NULL)
