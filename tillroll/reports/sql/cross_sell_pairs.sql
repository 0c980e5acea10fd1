-- The orders in which each add-on comes with each primary product.
WITH items AS (
    SELECT DISTINCT order_id, product_id, is_primary_item <> 0 AS is_primary
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND is_primary_item IS NOT NULL
),
primaries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM items WHERE is_primary
)
SELECT
    p.product_id AS primary_product_id,
    a.product_id AS addon_product_id,
    count(*) AS order_count,
    p.orders AS primary_orders,
    count(*) / p.orders AS attach_rate
FROM primaries p
JOIN items a ON a.order_id = p.order_id AND NOT a.is_primary
GROUP BY p.product_id, a.product_id, p.orders
