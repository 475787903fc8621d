WITH schedule AS (
    SELECT
        campaign_id,
        nullif(count(day_date), 0)::INTEGER AS booked_days,
        count(day_date) FILTER (
            EXISTS (SELECT 1 FROM clean_measurements AS measurement
                    WHERE measurement.campaign_id = booked.campaign_id AND date = day_date)
        ) AS measured_days,
        sum(revenue) AS on_schedule
    FROM booked_days AS booked
    GROUP BY campaign_id
)
SELECT
    campaign_id,
    booked_days,
    measured_days,
    round(1e4 * measured_days / booked_days) / 100 AS coverage_pct,
    on_schedule::DECIMAL(22, 2) AS revenue_on_schedule,
    (revenue - on_schedule)::DECIMAL(22, 2) AS revenue_off_schedule
FROM schedule
JOIN campaign_revenues USING (campaign_id)
