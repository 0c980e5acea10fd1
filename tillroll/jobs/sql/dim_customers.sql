-- The customer dimension.
SELECT
    user_id AS customer_id, first_name, last_name, email,
    billing_street_address, billing_city, billing_state, billing_postal_code, billing_country,
    shipping_street_ddress AS shipping_street_address,
    shipping_city, shipping_state, shipping_postal_code, shipping_country,
    created_at::DATE AS customer_since
FROM shop_users
