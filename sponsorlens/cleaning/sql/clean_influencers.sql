WITH parsed AS (
    SELECT
        *,
        CASE WHEN engagement_rate ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
             THEN try_cast(engagement_rate AS DECIMAL(5, 2)) END AS rate,
        CASE WHEN city NOT IN (FROM missing_markers)
             THEN array_to_string([
                 upper(run[1]) || lower(run[2:])
                 FOR run IN regexp_extract_all(city, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')], '')
             END AS titled_city
    FROM influencers
),
with_median AS (
    SELECT *, (SELECT median(rate::DECIMAL(6, 3)) FROM parsed) AS median_rate FROM parsed
)
SELECT DISTINCT
    influencer_id,
    CASE WHEN influencer_name NOT IN (FROM missing_markers) THEN influencer_name END
        AS influencer_name,
    CASE WHEN platform NOT IN (FROM missing_markers) THEN platform END AS platform,
    CASE WHEN category NOT IN (FROM missing_markers) THEN category END AS category,
    followers_count,
    coalesce(nullif(titled_city, 'Nan'), 'Unknown') AS city,
    coalesce(rate, round(median_rate, 2))::DECIMAL(5, 2) AS engagement_rate,
    if(coalesce(rate, median_rate) >= median_rate, 'High', 'Low') AS high_engagement_flag
FROM with_median
