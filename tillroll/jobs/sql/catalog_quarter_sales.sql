SELECT
    month(o.created_at) AS month_num,
    i.product_id,
    count(*) AS items_sold,
    sum(i.price_usd) AS revenue,
    sum(i.price_usd) FILTER (dayofweek(o.created_at) IN (0, 6)) AS weekend_revenue,
    sum(i.price_usd - i.cogs_usd) AS gross_profit
FROM order_items i
JOIN shop_orders o USING (order_id)
WHERE year(o.created_at) = 2024 AND quarter(o.created_at) = 4
GROUP BY ALL
