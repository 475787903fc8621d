WITH spans AS (
    SELECT
        *,
        greatest(campaign_start_date, campaign_end_date) AS final_day,
        unnest(generate_series(
            date_trunc('month', campaign_start_date), final_day::TIMESTAMP, INTERVAL 1 MONTH
        ))::DATE AS month
    FROM clean_campaigns
),
accrued AS (
    SELECT
        *,
        round(
            (100 * campaign_budget)::HUGEINT
            * (least(last_day(month), final_day) - campaign_start_date + 1)
            / (final_day - campaign_start_date + 1)
        )::BIGINT * 0.01 AS so_far
    FROM spans
),
entries (brand_id, month, accrued_budget, paid, revenue) AS (
    SELECT brand_id, month,
           so_far - lag(so_far, 1, 0) OVER (PARTITION BY campaign_id ORDER BY month), 0, 0
    FROM accrued
    UNION ALL
    SELECT brand_id, NULL, campaign_budget, 0, 0
    FROM clean_campaigns WHERE campaign_start_date IS NULL
    UNION ALL
    SELECT brand_id, date_trunc('month', payment_date)::DATE, 0, amount_paid, 0
    FROM clean_payments JOIN clean_campaigns USING (campaign_id) WHERE payment_status = 'Paid'
    UNION ALL
    SELECT brand_id, date_trunc('month', date)::DATE, 0, 0, revenue_generated
    FROM clean_measurements JOIN clean_campaigns USING (campaign_id)
),
closed AS (
    SELECT
        brand_id,
        month,
        coalesce(sum(accrued_budget), 0)::DECIMAL(22, 2) AS accrued_budget,
        sum(paid)::DECIMAL(22, 2) AS paid,
        sum(revenue)::DECIMAL(22, 2) AS revenue
    FROM entries
    GROUP BY brand_id, month
)
SELECT
    *,
    (sum(accrued_budget - paid) FILTER (WHERE month IS NOT NULL)
        OVER (PARTITION BY brand_id ORDER BY month NULLS FIRST))::DECIMAL(22, 2) AS unpaid_to_date
FROM closed
