WITH earlier AS (
    SELECT date, sum(revenue_generated) AS earlier_revenue FROM clean_measurements GROUP BY ALL
)
SELECT
    merged.date,
    count(*) AS measurements,
    sum(conversions)::BIGINT AS conversions,
    sum(revenue_generated)::DECIMAL(22, 2) AS revenue,
    (revenue - coalesce(earlier_revenue, 0))::DECIMAL(22, 2) AS revenue_change
FROM restated_measurements AS merged
LEFT JOIN earlier ON merged.date IS NOT DISTINCT FROM earlier.date
GROUP BY merged.date, earlier_revenue
