-- Order headers under their warehouse names.
SELECT
    order_id, created_at, website_session_id, user_id AS customer_id, primary_product_id,
    items_purchased, price_usd AS order_total_usd, cogs_usd AS order_cogs_usd
FROM shop_orders
