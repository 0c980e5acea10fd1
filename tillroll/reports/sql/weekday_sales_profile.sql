-- Sales per weekday in each year that has any.
WITH sales AS (
    SELECT i.*, o.user_id, o.created_at::DATE AS day, date_trunc('month', o.created_at)::DATE AS month
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    WHERE o.created_at IS NOT NULL
),
calendar AS (
    SELECT DATE '2020-01-01' + range::INT AS day FROM range(3653)
)
SELECT
    year(day) AS year,
    dayofweek(day) AS day_of_week_num,
    strftime(day, '%a') AS day_of_week_name,
    isodow(day) >= 6 AS is_weekend,
    count(DISTINCT day) AS calendar_days,
    count(DISTINCT day) FILTER (order_id IS NOT NULL) AS selling_days,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price_usd), 0) AS revenue,
    revenue::DOUBLE / calendar_days AS avg_daily_revenue
FROM calendar LEFT JOIN sales USING (day)
WHERE year(day) IN (SELECT year(day) FROM sales)
GROUP BY 1, 2, 3, 4
