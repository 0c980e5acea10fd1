-- The keys that the fact repeats.
WITH fact AS (
    SELECT order_item_id, count(*) AS fact_rows
    FROM order_items LEFT JOIN shop_orders USING (order_id)
    GROUP BY 1
)
SELECT order_item_id, fact_rows, count(*) AS source_rows
FROM fact JOIN order_items USING (order_item_id)
WHERE fact_rows > 1
GROUP BY ALL
