-- Sales per year and shipping region in the customer master.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    WHERE o.created_at IS NOT NULL
)
SELECT
    year(day) AS year,
    nullif(lower(trim(shipping_country, ' ')), '') AS country,
    nullif(lower(trim(shipping_state, ' ')), '') AS state,
    coalesce(sum(price_usd), 0) AS revenue,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS customer_count,
    revenue::DOUBLE / order_count AS avg_order_value
FROM sales LEFT JOIN shop_users USING (user_id)
GROUP BY 1, 2, 3
