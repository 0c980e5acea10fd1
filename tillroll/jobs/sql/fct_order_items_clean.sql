-- The fact of the newest line per id and the newest header per order.
WITH lines AS (
    SELECT * FROM order_items
    WHERE order_item_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY created_at DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
            is_primary_item DESC NULLS LAST, price_usd DESC NULLS LAST, cogs_usd DESC NULLS LAST)
),
headers AS (
    SELECT * FROM shop_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY created_at DESC NULLS LAST, website_session_id DESC NULLS LAST, user_id DESC NULLS LAST)
)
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
FROM lines i
LEFT JOIN headers o ON o.order_id = i.order_id
