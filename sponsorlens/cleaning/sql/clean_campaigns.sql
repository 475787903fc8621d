WITH parsed AS (
    SELECT
        campaign_id,
        campaign_budget,
        CASE WHEN brand_id NOT IN (FROM missing_markers) THEN brand_id END AS brand_id,
        CASE WHEN influencer_id NOT IN (FROM missing_markers) THEN influencer_id END
            AS influencer_id,
        CASE WHEN campaign_type NOT IN (FROM missing_markers) THEN campaign_type END
            AS campaign_type,
        CASE WHEN campaign_status NOT IN (FROM missing_markers) THEN campaign_status END
            AS campaign_status,
        CASE WHEN COLUMNS('_date$') ~ '^\d{4}-\d\d-\d\d$'
              AND COLUMNS('_date$') BETWEEN '1677-09-22' AND '2262-04-11'
             THEN try_cast(COLUMNS('_date$') AS DATE) END
    FROM campaigns
),
ended AS (
    SELECT * REPLACE (coalesce(campaign_end_date, campaign_start_date + 7) AS campaign_end_date)
    FROM parsed
)
SELECT DISTINCT
    campaign_id, brand_id, influencer_id, campaign_type, campaign_start_date, campaign_end_date,
    campaign_budget, campaign_status,
    CASE WHEN campaign_start_date IS NOT NULL
         THEN greatest(campaign_end_date - campaign_start_date, 1)::INTEGER
         END AS campaign_duration_days,
    if(count(brand_id) OVER (PARTITION BY brand_id) > 1, 'Yes', 'No') AS is_repeat_brand
FROM ended
