-- An exact profile of every column of the four modelled tables.
WITH cells (table_name, column_name, value) AS (
    SELECT 'shop_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_users)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT
    c.table_name,
    c.column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
    CASE WHEN data_type = 'VARCHAR' THEN max(length(value)) END AS max_length
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
WHERE c.table_name IN ('shop_orders', 'order_items', 'products', 'shop_users')
GROUP BY c.table_name, c.column_name, data_type
