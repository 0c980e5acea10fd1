-- Order lines with a true or false primary-item flag.
SELECT * REPLACE (is_primary_item <> 0 AS is_primary_item) FROM order_items
