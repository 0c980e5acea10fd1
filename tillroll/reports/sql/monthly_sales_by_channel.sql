-- Each sales channel's orders, units and revenue per month.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND order_date NOT LIKE '0000%' THEN try_cast(order_date[:10] AS DATE) END AS day
    FROM wholesale_orders
),
sales AS (
    SELECT 'shop' AS sales_channel, o.created_at::DATE AS day, order_id, 1 AS quantity, i.price_usd
    FROM order_items i JOIN shop_orders o USING (order_id)
    UNION ALL
    SELECT 'wholesale', day, order_id, quantity, price_usd
    FROM wholesale_order_items JOIN dated USING (order_id)
)
SELECT
    date_trunc('month', day)::DATE AS month,
    sales_channel,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS items_sold,
    coalesce(sum(quantity * price_usd::DECIMAL(24, 2)), 0) AS revenue,
    revenue::DOUBLE / order_count AS avg_order_value,
    CASE WHEN sum(revenue) OVER whole > 0
        THEN revenue::DOUBLE / (sum(revenue) OVER whole)::DOUBLE END AS revenue_share
FROM sales
GROUP BY 1, 2
WINDOW whole AS (PARTITION BY month)
