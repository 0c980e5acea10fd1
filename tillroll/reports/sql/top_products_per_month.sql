-- The five best sellers of each month.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month,
        p.product_name
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    JOIN products p USING (product_id)
    WHERE o.created_at IS NOT NULL AND p.product_name IS NOT NULL
),
monthly AS (
    SELECT month, product_name, coalesce(sum(price_usd), 0) AS revenue, count(*) AS items_sold
    FROM sales
    GROUP BY ALL
)
SELECT
    month,
    row_number() OVER (whole ORDER BY revenue DESC, product_name) AS revenue_rank,
    product_name,
    revenue,
    items_sold,
    CASE WHEN sum(revenue) OVER whole > 0
        THEN revenue::DOUBLE / (sum(revenue) OVER whole)::DOUBLE END AS revenue_share
FROM monthly
WINDOW whole AS (PARTITION BY month)
QUALIFY revenue_rank <= 5
