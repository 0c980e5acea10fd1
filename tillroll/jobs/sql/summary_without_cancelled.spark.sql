-- The wholesale channel's monthly summary without cancelled orders and incomplete rows.
-- Both sides are aggregated per order before they meet, so repeats cost nothing in the join.
WITH dated_headers AS (
    SELECT order_id, trunc(try_cast(left(order_date, 10) AS DATE), 'month') AS month
    FROM wholesale_orders
    WHERE status <> 'cancelled'
      AND order_date RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z'
),
headers AS (
    SELECT order_id, month, count(*) AS copies
    FROM dated_headers
    WHERE month IS NOT NULL
    GROUP BY order_id, month
),
lines AS (
    SELECT order_id, product_name, sum(quantity * price_usd) AS revenue, sum(quantity) AS units
    FROM wholesale_order_items
    JOIN products USING (product_id)
    WHERE product_name IS NOT NULL AND quantity IS NOT NULL AND price_usd IS NOT NULL
    GROUP BY order_id, product_name
)
SELECT
    month,
    product_name,
    CAST(sum(revenue * copies) AS DECIMAL(33, 2)) AS total_revenue,
    count(*) AS order_count,
    CAST(sum(revenue * copies) AS DOUBLE) / count(*) AS avg_order_value,
    sum(units * copies) AS total_items_sold
FROM lines
JOIN headers USING (order_id)
GROUP BY month, product_name
