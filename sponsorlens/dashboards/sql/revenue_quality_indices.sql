WITH per_campaign AS (
    SELECT
        sum(revenue_generated) AS revenue,
        revenue * count(*) OVER () > sum(revenue) OVER () AS above_mean,
        avg(roi_ratio) AS mean_roi,
        stddev_pop(revenue_generated) / nullif(avg(revenue_generated), 0) AS variation
    FROM vw_campaign_effectiveness
    GROUP BY campaign_id
),
means AS (
    SELECT
        avg(conversion_rate_pct) AS rate,
        avg(roi_ratio) AS roi,
        avg(revenue_generated) AS earned,
        avg(campaign_budget) AS budget
    FROM vw_campaign_effectiveness
)
SELECT
    round(1000000 * sum(if(above_mean, revenue, 0)) / nullif(100 * sum(revenue), 0)) / 100
        AS revenue_dependence_index,
    (SELECT round(rate * roi * earned / nullif(budget, 0), 2)
     FROM means) AS campaign_efficiency_frontier_score,
    round(avg(mean_roi) / nullif(avg(variation), 0), 2) AS profit_reliability_index
FROM per_campaign
