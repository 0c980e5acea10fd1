-- The product dimension.
SELECT
    product_id, product_name, description AS product_description,
    created_at::DATE AS product_launch_date
FROM products
