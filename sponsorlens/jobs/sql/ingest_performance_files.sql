WITH split AS (
    SELECT
        line_id,
        line_text ~ '^("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*$' AS is_well_quoted,
        [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS fields
    FROM performance_lines
    WHERE line_no <> 1 AND line_text <> ''
),
inspected AS (
    SELECT
        *,
        CASE WHEN NOT is_well_quoted THEN 'bad_quotes'
             WHEN len(fields) > 10 THEN 'too_many_fields'
             WHEN fields[1] IN (FROM missing_markers) THEN 'missing_id' END AS defect
    FROM split
),
judged AS (
    SELECT
        line_id,
        coalesce(defect, if(line_id = min(line_id) OVER same_id, 'accepted', 'repeated')) AS status,
        fields[1] AS performance_id, fields[2] AS campaign_id, fields[3] AS date,
        [if(field ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$', field, NULL)
         FOR field IN list_resize(fields, 10)[4:]] AS numbers,
        [coalesce(try_cast(try_cast(number AS DECIMAL(18, 0)) AS INTEGER), 0)
         FOR number IN numbers] AS counters
    FROM inspected
    WINDOW same_id AS (PARTITION BY fields[1], defect)
)
SELECT
    line_id, status, performance_id,
    CASE WHEN campaign_id NOT IN (FROM missing_markers) THEN campaign_id END AS campaign_id,
    CASE WHEN date ~ '^\d{4}-\d\d-\d\d$' AND date BETWEEN '1677-09-22' AND '2262-04-11'
         THEN try_cast(date AS DATE) END AS date,
    counters[1] AS impressions, counters[2] AS clicks, counters[3] AS likes,
    counters[4] AS comments, counters[5] AS shares, counters[6] AS conversions,
    coalesce(try_cast(numbers[7] AS DECIMAL(12, 2)), 0) AS revenue_generated
FROM judged
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'accepted'
