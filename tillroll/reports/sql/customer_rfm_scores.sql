-- Every buyer scored from 1 to 5 on recency, frequency and spending.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    WHERE o.created_at IS NOT NULL
),
buyers AS (
    SELECT
        user_id AS customer_id,
        DATE '2025-01-01' - max(day) AS recency_days,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(price_usd), 0) AS revenue
    FROM sales
    WHERE user_id IS NOT NULL AND day < DATE '2025-01-01'
    GROUP BY 1
)
SELECT *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
FROM buyers
