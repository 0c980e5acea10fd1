-- Orders per year and the region where the customer lived when ordering.
WITH updates AS (
    SELECT * FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY update_id DESC) = 1
),
addressed AS (
    SELECT
        o.*,
        CASE WHEN c.user_id IS NULL THEN u.shipping_country
            WHEN c.is_deleted = 0 THEN c.shipping_country END AS raw_country,
        CASE WHEN c.user_id IS NULL THEN u.shipping_state
            WHEN c.is_deleted = 0 THEN c.shipping_state END AS raw_state
    FROM shop_orders o
    ASOF LEFT JOIN updates c ON c.user_id = o.user_id AND o.created_at >= c.updated_at
    LEFT JOIN shop_users u ON u.user_id = o.user_id
    WHERE o.created_at IS NOT NULL
)
SELECT
    year(created_at) AS year,
    nullif(lower(trim(raw_country, ' ')), '') AS country,
    nullif(lower(trim(raw_state, ' ')), '') AS state,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price_usd), 0) AS revenue
FROM addressed
GROUP BY 1, 2, 3
