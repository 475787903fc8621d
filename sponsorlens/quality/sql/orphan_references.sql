WITH unmatched (child_column, orphan_id) AS (
    SELECT 'campaigns.brand_id', brand_id FROM clean_campaigns ANTI JOIN brands USING (brand_id)
    UNION ALL
    SELECT 'campaigns.influencer_id', influencer_id
    FROM clean_campaigns ANTI JOIN influencers USING (influencer_id)
    UNION ALL
    SELECT 'performance.campaign_id', campaign_id
    FROM clean_measurements ANTI JOIN campaigns USING (campaign_id)
    UNION ALL
    SELECT 'payments.campaign_id', campaign_id
    FROM clean_payments ANTI JOIN campaigns USING (campaign_id)
)
SELECT *, count(*) AS referring_rows FROM unmatched WHERE orphan_id IS NOT NULL GROUP BY ALL
