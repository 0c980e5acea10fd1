-- The active customers of each first-order month in each later month.
WITH dated AS (
    SELECT user_id, created_at,
        date_trunc('month', min(created_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM shop_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, created_at::DATE) AS months_since,
    count(DISTINCT user_id) AS active_customers,
    max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
    active_customers / cohort_size AS retention
FROM dated
GROUP BY 1, 2
