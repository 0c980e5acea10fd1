-- Each month's sales by the month in which their lines arrived.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    WHERE o.created_at IS NOT NULL
)
SELECT
    month,
    CASE WHEN created_at > month THEN date_trunc('month', created_at)::DATE ELSE month END AS arrival_month,
    count(*) AS items_sold,
    coalesce(sum(price_usd), 0) AS revenue,
    sum(revenue) OVER (PARTITION BY month ORDER BY arrival_month) AS revenue_to_date,
    arrival_month > month AS is_restatement
FROM sales
GROUP BY 1, 2
