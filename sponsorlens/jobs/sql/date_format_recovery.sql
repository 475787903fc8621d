WITH delivered (table_name, column_name, row_id, raw_value) AS (
    SELECT 'brands', 'onboard_date', brand_id, onboard_date FROM brands
    UNION SELECT 'campaigns', 'campaign_start_date', campaign_id, campaign_start_date FROM campaigns
    UNION SELECT 'campaigns', 'campaign_end_date', campaign_id, campaign_end_date FROM campaigns
    UNION SELECT 'performance', 'date', performance_id, date FROM performance
    UNION SELECT 'payments', 'payment_date', payment_id, payment_date FROM payments
),
spelled AS (
    SELECT
        *,
        if(raw_value ~ '^\d{4}-\d\d-\d\d$', raw_value, NULL) AS as_iso,
        if(raw_value ~ '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', raw_value[:10], NULL)
            AS as_timed,
        if(raw_value ~ '^\d\d\.\d\d\.\d{4}$',
           concat_ws('-', raw_value[7:], raw_value[4:5], raw_value[:2]), NULL) AS as_dotted,
        if(raw_value ~ '^\d\d/\d\d/\d{4}$',
           concat_ws('-', raw_value[7:], raw_value[:2], raw_value[4:5]), NULL) AS as_month_first,
        if(raw_value ~ '^\d\d/\d\d/\d{4}$',
           concat_ws('-', raw_value[7:], raw_value[4:5], raw_value[:2]), NULL) AS as_day_first
    FROM delivered
    WHERE raw_value NOT IN (FROM missing_markers)
),
dated AS (
    SELECT
        table_name, column_name, row_id, raw_value,
        CASE WHEN COLUMNS('^as_') BETWEEN '1677-09-22' AND '2262-04-11'
             THEN try_cast(COLUMNS('^as_') AS DATE) END
    FROM spelled
),
judged AS (
    SELECT *, count(as_day_first) OVER own > count(as_month_first) OVER own AS is_day_first
    FROM dated
    WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT
    table_name, column_name, row_id, raw_value,
    CASE WHEN as_timed IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss'
         WHEN as_dotted IS NOT NULL THEN 'dd.MM.yyyy'
         WHEN as_day_first IS NOT NULL AND is_day_first THEN 'dd/MM/yyyy'
         WHEN as_month_first IS NOT NULL AND NOT is_day_first THEN 'MM/dd/yyyy' END AS date_format,
    coalesce(as_timed, as_dotted, if(is_day_first, as_day_first, as_month_first)) AS recovered_date
FROM judged
WHERE as_iso IS NULL
