-- Each month's fact revenue, split by whether the summary counts it.
WITH fact AS (
    SELECT
        date_trunc('month', o.created_at)::DATE AS month,
        i.price_usd,
        CASE
            WHEN o.order_id IS NULL THEN 'no_header'
            WHEN p.product_id IS NULL THEN 'no_product'
            ELSE 'counted'
        END AS fate
    FROM order_items i
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT
    month,
    count(*) AS fact_rows,
    coalesce(sum(price_usd), 0) AS fact_revenue,
    count(*) FILTER (fate = 'counted') AS summary_items,
    coalesce(sum(price_usd) FILTER (fate = 'counted'), 0) AS summary_revenue,
    coalesce(sum(price_usd) FILTER (fate = 'no_header'), 0) AS no_header_revenue,
    coalesce(sum(price_usd) FILTER (fate = 'no_product'), 0) AS no_product_revenue
FROM fact
GROUP BY month
