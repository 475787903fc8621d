SELECT
    campaign_id,
    campaign_budget,
    revenue,
    round(1000000 * (revenue - campaign_budget) / nullif(100 * campaign_budget, 0)) / 100
        AS roi_pct,
    round(100 * campaign_budget / campaign_duration_days) / 100 AS budget_per_day,
    round(100 * revenue / campaign_duration_days) / 100 AS revenue_per_day,
    rank() OVER richest_first AS revenue_rank,
    round(1000000 * sum(revenue) OVER richest_first / nullif(100 * sum(revenue) OVER (), 0)) / 100
        AS cumulative_share_pct
FROM campaign_revenues
WINDOW richest_first AS (ORDER BY revenue DESC)
