SELECT brand_name, sum(revenue_generated)::DECIMAL(22, 2) AS total_revenue
FROM partnered_measurements
GROUP BY ALL
ORDER BY total_revenue DESC, brand_name NULLS FIRST
LIMIT 10
