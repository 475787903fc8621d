SELECT date, sum(revenue_generated)::DECIMAL(22, 2) AS daily_revenue
FROM partnered_measurements
GROUP BY ALL
