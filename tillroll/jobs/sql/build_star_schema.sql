-- The sizes of the star schema's models and the failures of its two tests.
WITH fact AS (
    SELECT order_item_id FROM order_items LEFT JOIN shop_orders USING (order_id)
),
counted (name, kind, row_count) AS (
    SELECT 'stg_orders', 'view', count(*) FROM shop_orders
    UNION ALL SELECT 'stg_order_items', 'view', count(*) FROM order_items
    UNION ALL SELECT 'stg_products', 'view', count(*) FROM products
    UNION ALL SELECT 'stg_customers', 'view', count(*) FROM shop_users
    UNION ALL SELECT 'dim_customers', 'table', count(*) FROM shop_users
    UNION ALL SELECT 'dim_products', 'table', count(*) FROM products
    UNION ALL SELECT 'dim_date', 'table', DATE '2030-01-01' - DATE '2020-01-01'
    UNION ALL SELECT 'fct_order_items', 'table', count(*) FROM fact
    UNION ALL SELECT 'not_null_order_item_id', 'test', count(*) - count(order_item_id) FROM fact
    UNION ALL SELECT 'unique_order_item_id', 'test', count(order_item_id)
        FROM (SELECT order_item_id FROM fact GROUP BY 1 HAVING count(*) > 1)
)
SELECT *, kind <> 'test' OR row_count = 0 AS passed FROM counted
