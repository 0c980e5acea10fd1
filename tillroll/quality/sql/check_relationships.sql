-- Null and orphan values behind each reference between the source tables.
WITH links (child_table, column_name, parent_table) AS (
    VALUES
        ('order_items', 'order_id', 'shop_orders'),
        ('order_items', 'product_id', 'products'),
        ('shop_orders', 'user_id', 'shop_users'),
        ('shop_orders', 'website_session_id', 'website_sessions'),
        ('website_pageviews', 'website_session_id', 'website_sessions'),
        ('order_item_refunds', 'order_item_id', 'order_items')
),
uses (child_table, column_name, value, known) AS (
    SELECT 'order_items', 'order_id', order_id,
        EXISTS (FROM shop_orders p WHERE p.order_id = c.order_id)
    FROM order_items c
    UNION ALL
    SELECT 'order_items', 'product_id', product_id,
        EXISTS (FROM products p WHERE p.product_id = c.product_id)
    FROM order_items c
    UNION ALL
    SELECT 'shop_orders', 'user_id', user_id,
        EXISTS (FROM shop_users p WHERE p.user_id = c.user_id)
    FROM shop_orders c
    UNION ALL
    SELECT 'shop_orders', 'website_session_id', website_session_id,
        EXISTS (FROM website_sessions p WHERE p.website_session_id = c.website_session_id)
    FROM shop_orders c
    UNION ALL
    SELECT 'website_pageviews', 'website_session_id', website_session_id,
        EXISTS (FROM website_sessions p WHERE p.website_session_id = c.website_session_id)
    FROM website_pageviews c
    UNION ALL
    SELECT 'order_item_refunds', 'order_item_id', order_item_id,
        EXISTS (FROM order_items p WHERE p.order_item_id = c.order_item_id)
    FROM order_item_refunds c
)
SELECT
    child_table, column_name, parent_table,
    count(known) AS child_rows,
    count(known) - count(value) AS null_rows,
    count(value) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT known) AS orphan_values,
    orphan_rows = 0 AS passed
FROM links
LEFT JOIN uses USING (child_table, column_name)
GROUP BY 1, 2, 3
