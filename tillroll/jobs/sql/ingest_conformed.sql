-- Every column of the three conformed tables with its position, row count and null count.
WITH measured (table_name, row_count, column_name, filled) AS (
    SELECT 'shop_orders', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM shop_orders)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM order_items)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'products', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM products)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (n))))
),
landed AS (
    SELECT table_name, column_name, ordinal_position AS position, row_count, row_count - filled AS nulls
    FROM measured
    JOIN information_schema.columns USING (table_name, column_name)
),
defaults (table_name, default_name, is_null) AS (
    VALUES ('shop_orders', 'status', 0), ('order_items', 'quantity', 0), ('products', 'category_id', 1)
)
SELECT
    replace(table_name, 'shop_', '') AS table_name,
    CASE table_name || '.' || column_name
        WHEN 'shop_orders.user_id' THEN 'customer_id'
        WHEN 'shop_orders.created_at' THEN 'order_date'
        ELSE column_name
    END AS column_name,
    position AS column_position,
    row_count,
    nulls AS null_count
FROM landed
UNION ALL
SELECT replace(table_name, 'shop_', ''), default_name, max(position) + 1, row_count, row_count * is_null
FROM landed
JOIN defaults USING (table_name)
GROUP BY table_name, default_name, row_count, is_null
