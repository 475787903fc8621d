SELECT DISTINCT
    performance_id,
    CASE WHEN campaign_id NOT IN (FROM missing_markers) THEN campaign_id END AS campaign_id,
    CASE WHEN date ~ '^\d{4}-\d\d-\d\d$' AND date BETWEEN '1677-09-22' AND '2262-04-11'
         THEN try_cast(date AS DATE) END AS date,
    -- The six counters are the columns whose names end in "s".
    coalesce(CASE WHEN COLUMNS('s$') ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
                  THEN try_cast(try_cast(COLUMNS('s$') AS DECIMAL(18, 0)) AS INTEGER) END, 0),
    coalesce(CASE WHEN revenue_generated ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
                  THEN try_cast(revenue_generated AS DECIMAL(12, 2)) END, 0) AS revenue_generated
FROM performance
