-- The order headers of both channels in one shape.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND order_date NOT LIKE '0000%' THEN try_cast(order_date[:10] AS DATE) END AS day
    FROM wholesale_orders
)
SELECT
    'shop' AS source, order_id, user_id AS customer_id, created_at::DATE AS order_date,
    'completed' AS status, false AS bad_date
FROM shop_orders
UNION ALL
SELECT 'wholesale', order_id, customer_id, day, status, order_date IS NOT NULL AND day IS NULL
FROM dated
