-- Sales on every calendar day, with seven-day and year-to-date totals.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    WHERE o.created_at IS NOT NULL
),
calendar AS (
    SELECT DATE '2020-01-01' + range::INT AS day FROM range(3653)
),
daily AS (
    SELECT
        day AS date_day,
        isodow(day) >= 6 AS is_weekend,
        count(DISTINCT order_id) AS order_count,
        count(order_id) AS items_sold,
        coalesce(sum(price_usd), 0) AS revenue
    FROM calendar LEFT JOIN sales USING (day)
    GROUP BY day
)
SELECT *,
    sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY year(date_day) ORDER BY date_day) AS revenue_ytd
FROM daily
