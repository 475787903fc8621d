SELECT DISTINCT
    payment_id,
    CASE WHEN campaign_id NOT IN (FROM missing_markers) THEN campaign_id END AS campaign_id,
    CASE WHEN payment_date ~ '^\d{4}-\d\d-\d\d$'
          AND payment_date BETWEEN '1677-09-22' AND '2262-04-11'
         THEN try_cast(payment_date AS DATE) END AS payment_date,
    CASE WHEN payment_mode NOT IN (FROM missing_markers) THEN payment_mode END AS payment_mode,
    CASE WHEN payment_status NOT IN (FROM missing_markers) AND lower(payment_status) <> 'nan'
         THEN upper(payment_status[1]) || lower(payment_status[2:])
         ELSE 'Pending' END AS payment_status,
    coalesce(CASE WHEN amount_paid ~ '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
                  THEN try_cast(amount_paid AS DECIMAL(12, 2)) END, 0) AS amount_paid
FROM payments
