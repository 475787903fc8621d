WITH ids (table_name, row_id) AS (
    SELECT 'brands', brand_id FROM brands
    UNION ALL SELECT 'influencers', influencer_id FROM influencers
    UNION ALL SELECT 'campaigns', campaign_id FROM campaigns
    UNION ALL SELECT 'performance', performance_id FROM performance
    UNION ALL SELECT 'payments', payment_id FROM payments
)
SELECT table_name, row_id, count(*) AS occurrences FROM ids GROUP BY ALL HAVING occurrences > 1
