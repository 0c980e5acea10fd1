-- Each product's sales in the six 30-day periods after its launch.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    WHERE o.created_at IS NOT NULL
),
periods AS (
    SELECT product_id, unnest(range(1, 7)) AS period, created_at::DATE AS product_launch_date
    FROM products
    WHERE created_at IS NOT NULL
)
SELECT
    p.*,
    count(s.order_id) AS items_sold,
    coalesce(sum(price_usd), 0) AS revenue,
    sum(revenue) OVER (PARTITION BY p.product_id ORDER BY period) AS revenue_to_date
FROM periods p
LEFT JOIN sales s ON s.product_id = p.product_id
    AND s.day - product_launch_date BETWEEN 30 * (period - 1) AND 30 * period - 1
GROUP BY p.product_id, period, product_launch_date
