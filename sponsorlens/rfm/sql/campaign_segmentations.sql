-- Campaigns are segmented twice: 'now', and 'earlier' from what was dated 90 days before the end.
WITH seen AS (
    SELECT 'now' AS moment, * FROM clean_measurements
    UNION ALL
    SELECT 'earlier', * FROM clean_measurements QUALIFY date <= max(date) OVER () - 90
),
metrics AS (
    SELECT
        moment,
        campaign_id,
        (max(max(date)) OVER (PARTITION BY moment) + 1 - max(date))::INTEGER AS recency,
        count(*) AS frequency,
        sum(revenue_generated)::DECIMAL(22, 2) AS monetary
    FROM seen
    GROUP BY moment, campaign_id
),
ranked AS (
    SELECT
        *,
        greatest(count(*) OVER (PARTITION BY moment) - 1, 1) AS span,
        row_number() OVER (PARTITION BY moment ORDER BY recency DESC, campaign_id) - 1 AS r,
        row_number() OVER (PARTITION BY moment ORDER BY frequency, campaign_id) - 1 AS f,
        row_number() OVER (PARTITION BY moment ORDER BY monetary, campaign_id) - 1 AS m
    FROM metrics
    WHERE campaign_id IS NOT NULL AND recency IS NOT NULL
)
SELECT
    moment, campaign_id, recency, frequency, monetary,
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
