WITH messages AS (
    SELECT *, make_timestamp(epoch_us(reported_at))::DATE AS report_date, count(*) AS deliveries
    FROM parsed_updates
    GROUP BY ALL
)
SELECT
    report_date,
    count(*) AS updates,
    sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (report_date - date > 7) AS late_updates,
    count(*) FILTER (date IS NULL) AS undated,
    count(*) FILTER (revenue_generated < 0) AS negative_revenue,
    count(*) FILTER (revenue_generated > 0 AND impressions = 0) AS revenue_without_impressions
FROM messages
GROUP BY ALL
