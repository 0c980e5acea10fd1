-- The wholesale lines that have a null or repeat their order and product.
SELECT *,
    concat_ws(',',
        CASE WHEN order_item_id IS NULL THEN 'order_item_id' END,
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN quantity IS NULL THEN 'quantity' END,
        CASE WHEN price_usd IS NULL THEN 'price_usd' END) AS null_columns,
    CASE WHEN order_id IS NOT NULL AND product_id IS NOT NULL
        THEN count(*) OVER (PARTITION BY order_id, product_id) END AS key_rows
FROM wholesale_order_items
QUALIFY null_columns <> '' OR key_rows > 1
