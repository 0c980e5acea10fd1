-- Revenue, orders, average order value and units per month and product name.
SELECT
    date_trunc('month', o.created_at)::DATE AS month,
    p.product_name,
    sum(i.price_usd) AS total_revenue,
    count(DISTINCT o.order_id) AS order_count,
    sum(i.price_usd)::DOUBLE / count(DISTINCT o.order_id) AS avg_order_value,
    count(*) AS total_items_sold,
    TIMESTAMP '2025-04-01 02:00:00' AS loaded_at
FROM order_items i
JOIN shop_orders o USING (order_id)
JOIN products p USING (product_id)
GROUP BY ALL
