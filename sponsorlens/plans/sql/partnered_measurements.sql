-- Measurements whose campaign, brand and influencer all exist.
SELECT
    * EXCLUDE (brand.city, influencer.city, category),
    brand.city AS brand_city,
    category AS influencer_category,
    likes::BIGINT + comments + shares AS engagement,
    conversions::BIGINT * 50 AS proxy_revenue
FROM clean_performance
JOIN clean_campaigns USING (campaign_id)
JOIN clean_brands AS brand USING (brand_id)
JOIN clean_influencers AS influencer USING (influencer_id)
