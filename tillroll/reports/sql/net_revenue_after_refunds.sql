-- Monthly revenue per product, net of refunds.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month,
        p.product_name
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    JOIN products p USING (product_id)
    WHERE o.created_at IS NOT NULL
),
refunds AS (
    SELECT order_item_id, coalesce(sum(refund_amount_usd), 0) AS paid_back
    FROM (SELECT DISTINCT * FROM order_item_refunds)
    GROUP BY 1
)
SELECT
    month,
    product_name,
    coalesce(sum(price_usd), 0) AS gross_revenue,
    coalesce(sum(paid_back), 0) AS refunded,
    gross_revenue - refunded AS net_revenue,
    count(*) AS items_sold,
    count(paid_back) AS items_refunded
FROM sales LEFT JOIN refunds USING (order_item_id)
GROUP BY 1, 2
