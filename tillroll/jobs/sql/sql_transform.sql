-- The wholesale channel's summary without cancelled orders and incomplete rows.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND order_date NOT LIKE '0000%' THEN try_cast(order_date[:10] AS DATE) END AS day
    FROM wholesale_orders
)
SELECT
    date_trunc('month', o.day)::DATE AS month,
    p.product_name,
    sum(i.quantity * i.price_usd::DECIMAL(24, 2)) AS total_revenue,
    count(DISTINCT o.order_id) AS order_count,
    total_revenue::DOUBLE / order_count AS avg_order_value,
    sum(i.quantity)::BIGINT AS total_items_sold
FROM wholesale_order_items i
JOIN dated o USING (order_id)
JOIN products p USING (product_id)
WHERE o.status <> 'cancelled' AND o.day IS NOT NULL AND p.product_name IS NOT NULL
    AND i.quantity IS NOT NULL AND i.price_usd IS NOT NULL
GROUP BY 1, 2
