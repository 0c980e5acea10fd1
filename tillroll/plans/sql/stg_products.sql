-- The product catalog.
SELECT product_id, created_at, product_name, description AS product_description FROM products
