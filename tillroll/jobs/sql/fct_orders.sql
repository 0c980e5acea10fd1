-- Each order once, from the newest row of each header, line and refund.
WITH headers AS (
    SELECT * FROM shop_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY created_at DESC NULLS LAST, website_session_id DESC NULLS LAST, user_id DESC NULLS LAST)
),
lines AS (
    SELECT * FROM order_items
    WHERE order_item_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY created_at DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
            is_primary_item DESC NULLS LAST, price_usd DESC NULLS LAST, cogs_usd DESC NULLS LAST)
),
refunds AS (
    SELECT * FROM order_item_refunds
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_item_refund_id
        ORDER BY created_at DESC NULLS LAST, order_item_id DESC NULLS LAST, order_id DESC NULLS LAST,
            refund_amount_usd DESC NULLS LAST)
),
per_line AS (
    SELECT order_item_id, sum(refund_amount_usd) AS paid_back FROM refunds GROUP BY 1
)
SELECT
    o.order_id,
    o.user_id AS customer_id,
    o.website_session_id,
    o.created_at::DATE AS order_date,
    count(i.order_item_id) AS items_sold,
    count(DISTINCT i.product_id) AS product_count,
    coalesce(sum(i.price_usd), 0) AS revenue,
    coalesce(sum(i.cogs_usd), 0) AS cogs,
    coalesce(sum(r.paid_back), 0) AS refunded,
    count(r.order_item_id) AS items_refunded,
    revenue - cogs - refunded AS net_profit
FROM headers o
LEFT JOIN lines i ON i.order_id = o.order_id
LEFT JOIN per_line r ON r.order_item_id = i.order_item_id
GROUP BY 1, 2, 3, 4
