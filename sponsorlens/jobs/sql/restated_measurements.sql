-- The measurements after the latest report of each has replaced or added its row.
WITH winners AS (
    SELECT * EXCLUDE (reported_at)
    FROM parsed_updates
    QUALIFY row_number()
        OVER (PARTITION BY performance_id ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT * FROM clean_measurements ANTI JOIN winners USING (performance_id)
UNION ALL BY NAME
SELECT * FROM winners
