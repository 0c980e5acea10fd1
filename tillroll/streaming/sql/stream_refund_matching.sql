-- Each refund with each of its lines sold in the 30 days before it.
SELECT
    r.order_item_refund_id, order_item_id, i.product_id, i.created_at AS sold_at,
    r.created_at AS refunded_at, i.price_usd, r.refund_amount_usd
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM order_item_refunds) r USING (order_item_id)
WHERE r.created_at BETWEEN i.created_at AND i.created_at + INTERVAL 30 DAY
