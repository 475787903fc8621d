WITH whole_rows (table_name, row_id, content) AS (
    SELECT 'brands', brand_id, to_json(brands) FROM brands
    UNION ALL SELECT 'influencers', influencer_id, to_json(influencers) FROM influencers
    UNION ALL SELECT 'campaigns', campaign_id, to_json(campaigns) FROM campaigns
    UNION ALL SELECT 'performance', performance_id, to_json(performance) FROM performance
    UNION ALL SELECT 'payments', payment_id, to_json(payments) FROM payments
),
per_id AS (
    SELECT table_name, count(*) AS delivered, count(DISTINCT content) AS variants
    FROM whole_rows
    GROUP BY table_name, row_id
    UNION ALL
    SELECT unnest(['brands', 'influencers', 'campaigns', 'performance', 'payments']), 0, 0
)
SELECT
    table_name,
    sum(delivered)::BIGINT AS raw_rows,
    sum(delivered - variants)::BIGINT AS copies,
    count(*) FILTER (variants > 1) AS conflicting_ids
FROM per_id
GROUP BY ALL
