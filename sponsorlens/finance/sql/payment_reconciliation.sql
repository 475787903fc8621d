SELECT
    campaign_id,
    campaign_budget,
    count(payment_id) AS payment_count,
    sum(if(payment_status = 'Paid', amount_paid, 0))::DECIMAL(22, 2) AS paid,
    sum(if(payment_status = 'Pending', amount_paid, 0))::DECIMAL(22, 2) AS pending,
    revenue,
    (campaign_budget - paid)::DECIMAL(22, 2) AS outstanding,
    CASE sign(outstanding) WHEN 0 THEN 'settled' WHEN 1 THEN 'underpaid' WHEN -1 THEN 'overpaid'
         ELSE 'no_budget' END AS settlement,
    round(10000 * revenue / nullif(100 * paid, 0)) / 100 AS realized_roi_ratio
FROM campaign_revenues
LEFT JOIN clean_payments USING (campaign_id)
GROUP BY campaign_id, campaign_budget, revenue
