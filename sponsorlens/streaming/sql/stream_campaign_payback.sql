WITH running AS (
    SELECT *, sum(revenue_generated) OVER (PARTITION BY campaign_id ORDER BY date) AS earned
    FROM vw_campaign_effectiveness
    WHERE campaign_budget > 0 AND date IS NOT NULL
)
SELECT
    campaign_id,
    campaign_budget,
    sum(revenue_generated)::DECIMAL(22, 2) AS revenue,
    max(date) AS last_date,
    min(date) FILTER (earned > campaign_budget) AS payback_date
FROM running
GROUP BY ALL
