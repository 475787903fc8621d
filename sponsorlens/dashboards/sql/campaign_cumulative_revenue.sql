SELECT campaign_id, day_date, (sum(revenue) OVER so_far)::DECIMAL(22, 2) AS cumulative_revenue
FROM booked_days
WINDOW so_far AS (PARTITION BY campaign_id ORDER BY day_date)
