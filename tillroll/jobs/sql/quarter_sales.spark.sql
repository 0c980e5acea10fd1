-- The period is only named on the calendar. Spark hands its days to the scan of the fact.
SELECT
    d.month_num,
    f.product_id,
    count(*) AS items_sold,
    CAST(sum(f.line_total_usd) AS DECIMAL(38, 2)) AS revenue,
    CAST(sum(f.line_total_usd) FILTER (WHERE d.is_weekend) AS DECIMAL(38, 2)) AS weekend_revenue,
    CAST(sum(f.line_total_usd - f.line_cogs_usd) AS DECIMAL(38, 2)) AS gross_profit
FROM {marts}.fct_order_items f
JOIN {marts}.dim_date d ON d.date_day = f.order_date
WHERE d.year = :year AND d.quarter = :quarter
GROUP BY d.month_num, f.product_id
