-- Each product's monthly revenue against the month and the year before.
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
    now.month,
    now.product_name,
    now.revenue,
    coalesce(m.revenue, 0) AS prev_month_revenue,
    coalesce(y.revenue, 0) AS prev_year_revenue,
    CASE WHEN m.revenue > 0 THEN (now.revenue - m.revenue)::DOUBLE / m.revenue::DOUBLE END AS month_growth,
    CASE WHEN y.revenue > 0 THEN (now.revenue - y.revenue)::DOUBLE / y.revenue::DOUBLE END AS year_growth
FROM monthly now
LEFT JOIN monthly m ON m.product_name = now.product_name AND m.month = now.month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.product_name = now.product_name AND y.month = now.month - INTERVAL 1 YEAR
