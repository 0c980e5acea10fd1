-- Subtotals at six grains of time and product.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month,
        p.product_name
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    JOIN products p USING (product_id)
    WHERE o.created_at IS NOT NULL
),
dated AS (SELECT *, date_trunc('year', month)::DATE AS year FROM sales)
SELECT
    CASE grouping(month, year, product_name)
        WHEN 2 THEN 'month_product' WHEN 3 THEN 'month' WHEN 4 THEN 'year_product'
        WHEN 5 THEN 'year' WHEN 6 THEN 'product' ELSE 'total'
    END AS grain,
    coalesce(month, year) AS period,
    product_name,
    coalesce(sum(price_usd), 0) AS revenue,
    count(*) AS items_sold,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS customer_count,
    revenue::DOUBLE / order_count AS avg_order_value
FROM dated
GROUP BY GROUPING SETS ((month, product_name), (month), (year, product_name), (year), (product_name), ())
HAVING count(*) > 0
