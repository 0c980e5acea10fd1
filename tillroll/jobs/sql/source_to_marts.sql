-- The fact per calendar month, taken straight from the source.
WITH fact AS (
    SELECT i.*, o.user_id,
        CASE WHEN year(o.created_at) BETWEEN 2020 AND 2029 THEN o.created_at END AS ordered_at
    FROM order_items i
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
)
SELECT
    year(ordered_at) AS year,
    month(ordered_at) AS month_num,
    count(*) AS fact_rows,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price_usd), 0) AS revenue,
    coalesce(sum(cogs_usd), 0) AS cogs,
    count(*) FILTER (user_id IN (SELECT user_id FROM shop_users)) AS rows_with_customer,
    count(*) FILTER (product_id IN (SELECT product_id FROM products)) AS rows_with_product
FROM fact
GROUP BY 1, 2
