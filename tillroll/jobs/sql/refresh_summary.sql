-- The wholesale channel's summary, which is published unless it holds a null.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND order_date NOT LIKE '0000%' THEN try_cast(order_date[:10] AS DATE) END AS day
    FROM wholesale_orders
),
summary AS (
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
    GROUP BY 1, 2
)
SELECT *,
    TIMESTAMP '2025-04-01 02:00:00' AS loaded_at,
    NOT bool_or(month IS NULL OR product_name IS NULL OR total_revenue IS NULL) OVER () AS published
FROM summary
