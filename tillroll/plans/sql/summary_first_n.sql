-- The first ten summary rows by month and product name.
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
SELECT
    row_number() OVER (ORDER BY month NULLS LAST, product_name NULLS LAST) AS row_position,
    month, product_name, total_revenue, order_count
FROM summary
QUALIFY row_position <= 10
