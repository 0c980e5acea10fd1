-- The order lines of both channels in one shape.
SELECT
    'shop' AS source, order_item_id, order_id, product_id, 1 AS quantity, price_usd,
    price_usd::DECIMAL(38, 2) AS line_total_usd
FROM order_items
UNION ALL
SELECT
    'wholesale', order_item_id, order_id, product_id, quantity, price_usd,
    quantity * price_usd::DECIMAL(24, 2)
FROM wholesale_order_items
