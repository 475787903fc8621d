WITH coerced (table_name, column_name) AS (
    SELECT 'brands', 'onboard_date'
    UNION ALL SELECT 'influencers', 'engagement_rate'
    UNION ALL SELECT 'campaigns', unnest(['campaign_start_date', 'campaign_end_date'])
    UNION ALL SELECT 'payments', unnest(['payment_date', 'amount_paid'])
    UNION ALL SELECT 'performance', unnest([
        'date', 'impressions', 'clicks', 'likes', 'comments', 'shares', 'conversions',
        'revenue_generated'])
),
cells (table_name, column_name, text) AS (
    SELECT 'brands', 'onboard_date', onboard_date FROM brands
    UNION ALL SELECT 'influencers', 'engagement_rate', engagement_rate FROM influencers
    UNION ALL SELECT 'campaigns', name, text FROM campaigns
        UNPIVOT INCLUDE NULLS (text FOR name IN (campaign_start_date, campaign_end_date))
    UNION ALL SELECT 'payments', name, text FROM payments
        UNPIVOT INCLUDE NULLS (text FOR name IN (payment_date, amount_paid))
    UNION ALL SELECT 'performance', name, text FROM performance
        UNPIVOT INCLUDE NULLS (text FOR name IN (
            date, impressions, clicks, likes, comments, shares, conversions, revenue_generated))
),
judged AS (
    SELECT
        *,
        text IS NULL OR text IN (FROM missing_markers) AS is_missing,
        CASE WHEN column_name LIKE '%date'
             THEN text ~ '^\d{4}-\d\d-\d\d$' AND text BETWEEN '1677-09-22' AND '2262-04-11'
                  AND try_cast(text AS DATE) IS NOT NULL
             WHEN text !~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$' THEN false
             WHEN column_name = 'engagement_rate' THEN try_cast(text AS DECIMAL(5, 2)) IS NOT NULL
             WHEN column_name IN ('amount_paid', 'revenue_generated')
             THEN try_cast(text AS DECIMAL(12, 2)) IS NOT NULL
             ELSE try_cast(try_cast(text AS DECIMAL(18, 0)) AS INTEGER) IS NOT NULL END AS is_valid
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_missing) AS missing_values,
    count(*) FILTER (is_valid) AS valid_values,
    count(*) FILTER (NOT is_missing AND NOT is_valid) AS invalid_values
FROM coerced
LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
