-- Each customer's orders, revenue and gross profit.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    WHERE o.created_at IS NOT NULL
)
SELECT
    user_id AS customer_id,
    u.created_at::DATE AS customer_since,
    min(day) AS first_order_date,
    max(day) AS last_order_date,
    count(DISTINCT order_id) AS order_count,
    count(order_id) AS items_sold,
    coalesce(sum(price_usd), 0) AS revenue,
    coalesce(sum(price_usd - cogs_usd), 0) AS gross_profit,
    revenue::DOUBLE / nullif(order_count, 0) AS avg_order_value
FROM shop_users u LEFT JOIN sales USING (user_id)
GROUP BY 1, 2
