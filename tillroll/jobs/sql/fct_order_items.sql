-- Each order line once per header, or once if it has none.
SELECT
    i.order_item_id,
    i.order_id,
    o.user_id AS customer_id,
    i.product_id,
    o.created_at::DATE AS order_date,
    i.is_primary_item <> 0 AS is_primary_item,
    1 AS quantity,
    i.price_usd AS unit_price_usd,
    i.price_usd AS line_total_usd,
    i.cogs_usd AS line_cogs_usd
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
