-- Orders by the first and by the last channel of the 30 days before them.
WITH numbered AS (
    SELECT *, row_number() OVER () AS number
    FROM (SELECT DISTINCT * FROM shop_orders WHERE created_at IS NOT NULL)
),
touches AS (
    SELECT user_id, created_at, website_session_id,
        coalesce(nullif(lower(trim(utm_source, ' ')), ''), 'direct') AS channel
    FROM website_sessions
),
credited AS (
    SELECT
        date_trunc('month', o.created_at)::DATE AS month,
        o.price_usd,
        list(channel ORDER BY t.created_at, t.website_session_id, channel) AS channels
    FROM numbered o
    LEFT JOIN touches t ON t.user_id = o.user_id
        AND t.created_at BETWEEN o.created_at - INTERVAL 30 DAY AND o.created_at
    GROUP BY number, o.created_at, o.price_usd
)
SELECT 'first' AS model, month, channels[1] AS channel, count(*) AS order_count,
    coalesce(sum(price_usd), 0) AS revenue
FROM credited GROUP BY 2, 3
UNION ALL
SELECT 'last', month, channels[-1], count(*), coalesce(sum(price_usd), 0)
FROM credited GROUP BY 2, 3
