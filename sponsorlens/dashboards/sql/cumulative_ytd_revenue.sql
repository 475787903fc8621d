SELECT date, (sum(proxy_revenue) OVER year_so_far)::BIGINT AS cumulative_ytd_revenue
FROM partnered_measurements
WINDOW year_so_far AS (PARTITION BY year(date) ORDER BY date)
QUALIFY year(date) = year(max(date) OVER ())
