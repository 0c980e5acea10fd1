-- The customer dimension after each account's last change.
WITH last_updates AS (
    SELECT * FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
),
accounts AS (
    SELECT * EXCLUDE (update_id, updated_at, is_deleted) FROM last_updates WHERE is_deleted = 0
    UNION ALL BY NAME
    SELECT * FROM shop_users ANTI JOIN user_updates USING (user_id)
)
SELECT
    user_id AS customer_id, first_name, last_name, email,
    billing_street_address, billing_city, billing_state, billing_postal_code, billing_country,
    shipping_street_ddress AS shipping_street_address,
    shipping_city, shipping_state, shipping_postal_code, shipping_country,
    created_at::DATE AS customer_since
FROM accounts
