-- Distinct header rows, orders and revenue per hour.
SELECT
    date_trunc('hour', created_at) AS hour_start,
    date_trunc('hour', created_at) + INTERVAL 1 HOUR AS hour_end,
    count(*) AS header_rows,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price_usd), 0) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders WHERE created_at IS NOT NULL)
GROUP BY ALL
