-- Accounts with one postal code whose names are at most one edit apart. The names are compared by
-- code point, where the built-in distance would count bytes.
WITH people AS (
    SELECT
        user_id,
        nullif(lower(trim(billing_postal_code, ' ')), '') AS postal_code,
        nullif(lower(trim(first_name, ' ')), '') || ' ' || nullif(lower(trim(last_name, ' ')), '') AS name
    FROM shop_users
)
SELECT a.user_id AS customer_id_a, b.user_id AS customer_id_b, (a.name <> b.name)::INT AS distance
FROM people a
JOIN people b ON a.postal_code = b.postal_code AND a.user_id < b.user_id
WHERE abs(length(a.name) - length(b.name)) <= 1
    AND list_bool_or([
        a.name[:i - 1] = b.name[:i - 1]
        AND (a.name[i + 1:] = b.name[i + 1:] OR a.name[i + 1:] = b.name[i:] OR a.name[i:] = b.name[i + 1:])
        FOR i IN range(1, length(a.name) + 2)
    ])
