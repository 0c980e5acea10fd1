-- Revenue, gross profit and margin per product and quarter.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month,
        p.product_name
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    LEFT JOIN products p USING (product_id)
    WHERE o.created_at IS NOT NULL
)
SELECT
    year(day) AS year,
    quarter(day) AS quarter,
    product_id,
    product_name,
    count(*) AS items_sold,
    coalesce(sum(price_usd), 0) AS revenue,
    count(*) - count(price_usd - cogs_usd) AS uncosted_items,
    coalesce(sum(price_usd - cogs_usd), 0) AS gross_profit,
    gross_profit::DOUBLE / nullif(sum(price_usd) FILTER (cogs_usd IS NOT NULL), 0)::DOUBLE AS margin
FROM sales
GROUP BY 1, 2, 3, 4
