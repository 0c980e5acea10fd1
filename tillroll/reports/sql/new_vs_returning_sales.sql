-- Each month's sales by new, returning and unknown customers.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    WHERE o.created_at IS NOT NULL
),
typed AS (
    SELECT *,
        CASE
            WHEN user_id IS NULL THEN 'unknown'
            WHEN month = min(month) OVER (PARTITION BY user_id) THEN 'new'
            ELSE 'returning'
        END AS customer_type
    FROM sales
)
SELECT
    month,
    customer_type,
    count(DISTINCT user_id) AS customer_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price_usd), 0) AS revenue,
    revenue::DOUBLE / order_count AS avg_order_value
FROM typed
GROUP BY 1, 2
