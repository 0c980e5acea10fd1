-- The accounts that chains of shared emails or billing addresses connect.
WITH RECURSIVE uses AS (
    SELECT user_id, [nullif(lower(trim(email, ' ')), '')] AS identifier FROM shop_users
    UNION ALL
    SELECT user_id,
        [nullif(lower(trim(billing_street_address, ' ')), ''),
            nullif(lower(trim(billing_postal_code, ' ')), '')]
    FROM shop_users
),
links AS (
    SELECT a.user_id AS one, b.user_id AS other
    FROM uses a JOIN uses b USING (identifier)
    WHERE list_count(identifier) = len(identifier)
),
reachable (one, other) AS (
    SELECT user_id, user_id FROM shop_users
    UNION
    SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
)
SELECT one AS customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY one
