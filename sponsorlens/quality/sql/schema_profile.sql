WITH tables (table_name, total_rows, filled, described) AS (
    SELECT 'brands', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM clean_brands) AS d)
    FROM clean_brands
    UNION ALL
    SELECT 'influencers', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM clean_influencers) AS d)
    FROM clean_influencers
    UNION ALL
    SELECT 'campaigns', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM clean_campaigns) AS d)
    FROM clean_campaigns
    UNION ALL
    SELECT 'performance', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM clean_performance) AS d)
    FROM clean_performance
    UNION ALL
    SELECT 'payments', count(*), [UNPACK(count(COLUMNS(*)))],
           (SELECT list(d) FROM (DESCRIBE FROM clean_payments) AS d)
    FROM clean_payments
),
positions AS (
    SELECT *, generate_subscripts(filled, 1)::INTEGER AS column_no FROM tables
)
SELECT
    table_name,
    described[column_no].column_name AS column_name,
    column_no,
    lower(described[column_no].column_type).replace('varchar', 'string').replace('integer', 'int')
        AS data_type,
    total_rows,
    filled[column_no] AS non_null_rows
FROM positions
