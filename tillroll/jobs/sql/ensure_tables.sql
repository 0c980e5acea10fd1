-- The columns of a prepared store, in which only the products have rows.
WITH tables (layer, table_name, names) AS (
    VALUES
        ('raw', 'orders', ['order_id', 'customer_id', 'order_date', 'status']),
        ('raw', 'order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'price_usd']),
        ('raw', 'products', ['product_id', 'product_name', 'category_id']),
        ('analytics', 'monthly_sales_summary', ['month', 'product_name', 'total_revenue',
            'order_count', 'avg_order_value', 'total_items_sold', 'loaded_at'])
),
listed AS (
    SELECT layer, table_name, unnest(names) AS column_name,
        generate_subscripts(names, 1) AS column_position
    FROM tables
)
SELECT *,
    CASE
        WHEN column_name IN ('quantity', 'category_id') THEN 'int'
        WHEN suffix(column_name, '_id') OR column_name IN ('order_count', 'total_items_sold') THEN 'bigint'
        WHEN column_name IN ('order_date', 'month') THEN 'date'
        WHEN column_name IN ('price_usd', 'total_revenue', 'avg_order_value') THEN 'decimal'
        WHEN column_name = 'loaded_at' THEN 'timestamp_ntz'
        ELSE 'string'
    END AS data_type,
    CASE WHEN table_name = 'products' THEN (SELECT count(*) FROM products) ELSE 0 END AS row_count
FROM listed
