WITH members AS (
    SELECT
        brand_id,
        date_trunc('quarter', onboard_date)::DATE AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_brands
    FROM clean_brands
)
SELECT
    cohort,
    date_diff('quarter', cohort, campaign_start_date)::INTEGER AS quarters_since,
    cohort_brands,
    count(DISTINCT brand_id) AS active_brands,
    count(*) AS campaigns,
    round(1e4 * active_brands / cohort_brands) / 100 AS retention_pct
FROM members
JOIN clean_campaigns USING (brand_id)
WHERE campaign_start_date >= cohort
GROUP BY cohort, quarters_since, cohort_brands
