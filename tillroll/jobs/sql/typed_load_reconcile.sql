-- How many wholesale orders have a date that can be loaded.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND order_date NOT LIKE '0000%' THEN try_cast(order_date[:10] AS DATE) END AS day
    FROM wholesale_orders
)
SELECT
    count(*) AS rows_sent,
    count(*) FILTER (order_date IS NULL OR day IS NOT NULL) AS rows_landed,
    rows_sent - rows_landed AS rows_rejected,
    min(day) AS first_date,
    max(day) AS last_date,
    rows_sent = rows_landed AS verified
FROM dated
