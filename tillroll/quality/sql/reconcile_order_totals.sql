-- The orders whose header disagrees with their lines.
WITH parts AS (
    SELECT order_id, 1 AS header, items_purchased, price_usd AS total FROM shop_orders
    UNION ALL BY NAME
    SELECT order_id, 1 AS line, price_usd FROM order_items
),
totals AS (
    SELECT
        order_id,
        count(header) AS header_rows,
        count(line) AS line_rows,
        max(items_purchased) AS header_items,
        max(total) AS header_total,
        coalesce(sum(price_usd), 0) AS line_total
    FROM parts
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN header_rows = 0 THEN 'no_header'
        WHEN header_rows > 1 THEN 'repeated_header'
        WHEN line_rows = 0 THEN 'no_lines'
        WHEN header_items IS DISTINCT FROM line_rows THEN 'item_count'
        WHEN header_total IS DISTINCT FROM line_total THEN 'total'
    END AS problem,
    * EXCLUDE (order_id)
FROM totals
WHERE problem IS NOT NULL
