-- Brands and influencers, each ranked among their own kind.
WITH metrics AS (
    SELECT
        kind,
        partner_id,
        (max(max(date)) OVER () + 1 - max(date))::INTEGER AS recency,
        count(*) AS frequency,
        sum(revenue_generated)::DECIMAL(22, 2) AS monetary
    FROM vw_campaign_effectiveness
    UNPIVOT INCLUDE NULLS (partner_id FOR kind IN (brand_id, influencer_id))
    GROUP BY kind, partner_id
),
ranked AS (
    SELECT
        *,
        greatest(count(*) OVER (PARTITION BY kind) - 1, 1) AS span,
        row_number() OVER (PARTITION BY kind ORDER BY recency DESC, partner_id) - 1 AS r,
        row_number() OVER (PARTITION BY kind ORDER BY frequency, partner_id) - 1 AS f,
        row_number() OVER (PARTITION BY kind ORDER BY monetary, partner_id) - 1 AS m
    FROM metrics
    WHERE partner_id IS NOT NULL AND recency IS NOT NULL
)
SELECT
    kind, partner_id, recency, frequency, monetary,
    greatest(ceil(5 * r / span), 1)::INTEGER AS r_score,
    greatest(ceil(5 * f / span), 1)::INTEGER AS f_score,
    greatest(ceil(5 * m / span), 1)::INTEGER AS m_score,
    concat(r_score, f_score, m_score) AS rfm_score,
    CASE WHEN rfm_score GLOB '[45][45][45]' THEN 'Champions'
         WHEN rfm_score GLOB '?[45][45]' THEN 'Loyal Customers'
         WHEN rfm_score GLOB '[45]??' THEN 'Recent Customers'
         WHEN rfm_score GLOB '[12][345]?' THEN 'At Risk'
         ELSE 'Others' END AS segment
FROM ranked
