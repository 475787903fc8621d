SELECT DISTINCT
    brand_id,
    CASE WHEN brand_name NOT IN (FROM missing_markers) THEN brand_name END AS brand_name,
    CASE WHEN industry NOT IN (FROM missing_markers) THEN upper(industry[1]) || lower(industry[2:])
         ELSE 'Nan' END AS industry,
    CASE WHEN city NOT IN (FROM missing_markers)
         THEN array_to_string([
             upper(run[1]) || lower(run[2:])
             FOR run IN regexp_extract_all(city, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')], '')
         ELSE 'Nan' END AS city,
    CASE WHEN contact_email NOT IN (FROM missing_markers) THEN contact_email END AS contact_email,
    CASE WHEN onboard_date ~ '^\d{4}-\d\d-\d\d$'
          AND onboard_date BETWEEN '1677-09-22' AND '2262-04-11'
         THEN try_cast(onboard_date AS DATE) END AS onboard_date
FROM brands
