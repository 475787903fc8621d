WITH delivered AS (
    FROM performance
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, reported_at) FROM performance_updates
),
cleaned AS (
    SELECT
        performance_id,
        CASE WHEN campaign_id NOT IN (FROM missing_markers) THEN campaign_id END AS campaign_id,
        CASE WHEN date ~ '^\d{4}-\d\d-\d\d$' AND date BETWEEN '1677-09-22' AND '2262-04-11'
             THEN try_cast(date AS DATE) END AS date,
        -- The six counters are the columns whose names end in "s".
        coalesce(CASE WHEN COLUMNS('s$') ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
                      THEN try_cast(try_cast(COLUMNS('s$') AS DECIMAL(18, 0)) AS INTEGER) END, 0),
        coalesce(CASE WHEN revenue_generated ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
                      THEN try_cast(revenue_generated AS DECIMAL(12, 2)) END, 0)
            AS revenue_generated
    FROM delivered
),
counted AS (
    SELECT *, count(*) AS raw_rows FROM cleaned GROUP BY ALL
),
compared AS (
    SELECT
        performance_id,
        count(*) AS versions,
        concat_ws(
            ',',
            if(count(DISTINCT [campaign_id]) > 1, 'campaign_id', NULL),
            if(count(DISTINCT [date]) > 1, 'date', NULL),
            if(count(DISTINCT impressions) > 1, 'impressions', NULL),
            if(count(DISTINCT clicks) > 1, 'clicks', NULL),
            if(count(DISTINCT likes) > 1, 'likes', NULL),
            if(count(DISTINCT comments) > 1, 'comments', NULL),
            if(count(DISTINCT shares) > 1, 'shares', NULL),
            if(count(DISTINCT conversions) > 1, 'conversions', NULL),
            if(count(DISTINCT revenue_generated) > 1, 'revenue_generated', NULL)
        ) AS differing_columns
    FROM counted
    GROUP BY performance_id
)
SELECT * FROM counted JOIN compared USING (performance_id) WHERE versions > 1
