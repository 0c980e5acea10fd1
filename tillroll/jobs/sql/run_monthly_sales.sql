-- The summary of a run in May 2025, which is published unless it holds a null.
WITH summary AS (
    SELECT
        date_trunc('month', o.created_at)::DATE AS month,
        p.product_name,
        sum(i.price_usd) AS total_revenue,
        count(DISTINCT o.order_id) AS order_count,
        sum(i.price_usd)::DOUBLE / count(DISTINCT o.order_id) AS avg_order_value,
        count(*) AS total_items_sold
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    JOIN products p USING (product_id)
    GROUP BY ALL
)
SELECT *,
    TIMESTAMP '2025-05-01 02:00:00' AS loaded_at,
    NOT bool_or(month IS NULL OR product_name IS NULL OR total_revenue IS NULL) OVER () AS published
FROM summary
