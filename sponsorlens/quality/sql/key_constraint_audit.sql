SELECT 'brands' AS table_name, 'brand_id' AS column_name, 'primary_key' AS kind,
       count(*) AS checked_rows, count(*) - count(DISTINCT brand_id) AS violations
FROM brands
UNION ALL
SELECT 'influencers', 'influencer_id', 'primary_key', count(*),
       count(*) - count(DISTINCT influencer_id)
FROM influencers
UNION ALL
SELECT 'campaigns', unnest(['campaign_id', 'brand_id', 'influencer_id']),
       unnest(['primary_key', 'foreign_key', 'foreign_key']), count(*),
       unnest([
           count(*) - count(DISTINCT campaign_id),
           count(*) FILTER (
               brand_id NOT IN (SELECT brand_id FROM brands UNION FROM missing_markers)),
           count(*) FILTER (
               influencer_id
               NOT IN (SELECT influencer_id FROM influencers UNION FROM missing_markers))
       ])
FROM campaigns
UNION ALL
SELECT 'performance', unnest(['performance_id', 'campaign_id']),
       unnest(['primary_key', 'foreign_key']), count(*),
       unnest([
           count(*) - count(DISTINCT performance_id),
           count(*) FILTER (
               campaign_id NOT IN (SELECT campaign_id FROM campaigns UNION FROM missing_markers))
       ])
FROM performance
UNION ALL
SELECT 'payments', unnest(['payment_id', 'campaign_id']),
       unnest(['primary_key', 'foreign_key']), count(*),
       unnest([
           count(*) - count(DISTINCT payment_id),
           count(*) FILTER (
               campaign_id NOT IN (SELECT campaign_id FROM campaigns UNION FROM missing_markers))
       ])
FROM payments
