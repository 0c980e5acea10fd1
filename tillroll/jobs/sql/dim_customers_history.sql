-- The versions of each customer's email and shipping address.
WITH states AS (
    SELECT *, NULL::TIMESTAMP AS updated_at, 0 AS is_deleted FROM shop_users
    UNION ALL BY NAME
    (SELECT * FROM user_updates
        QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY update_id DESC) = 1)
),
compared AS (
    SELECT *,
        [email, shipping_street_ddress, shipping_city, shipping_state, shipping_postal_code,
            shipping_country] AS tracked,
        is_deleted = 0 AND (coalesce(lag(is_deleted) OVER timeline, 1) <> 0
            OR tracked IS DISTINCT FROM lag(tracked) OVER timeline) AS starts
    FROM states
    WINDOW timeline AS (PARTITION BY user_id ORDER BY updated_at NULLS FIRST)
)
SELECT
    user_id AS customer_id,
    count(*) FILTER (starts) OVER timeline AS version,
    email, shipping_street_ddress AS shipping_street_address,
    shipping_city, shipping_state, shipping_postal_code, shipping_country,
    updated_at AS valid_from,
    lead(updated_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM compared
WHERE starts OR is_deleted <> 0
WINDOW timeline AS (PARTITION BY user_id ORDER BY updated_at NULLS FIRST)
QUALIFY starts
