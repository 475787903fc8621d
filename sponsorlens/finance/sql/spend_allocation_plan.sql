WITH booked AS (
    SELECT
        influencer_id,
        sum(campaign_budget)::DECIMAL(22, 2) AS current_budget,
        sum(revenue)::DECIMAL(22, 2) AS revenue
    FROM campaign_revenues
    WHERE campaign_budget > 0 AND influencer_id IS NOT NULL
    GROUP BY ALL
),
-- An influencer is capped if the rate at which they reach their cap does not yet spend everything.
earners AS (
    SELECT
        *,
        2 * sum(current_budget) OVER by_cap_rate
            + 2 * current_budget / revenue * (sum(revenue) OVER () - sum(revenue) OVER by_cap_rate)
            <= (SELECT sum(current_budget) FROM booked) AS capped
    FROM booked
    WHERE revenue > 0
    WINDOW by_cap_rate AS (ORDER BY current_budget / revenue)
),
rate AS (
    SELECT ((SELECT sum(current_budget) FROM booked) - sum(if(capped, 2 * current_budget, 0)))
           / sum(revenue) FILTER (NOT capped)
    FROM earners
)
SELECT
    booked.*,
    CASE capped WHEN true THEN 2 * booked.current_budget::DOUBLE
                WHEN false THEN (FROM rate) * booked.revenue
                ELSE 0 END AS proposed_budget
FROM booked
LEFT JOIN earners USING (influencer_id)
