-- One row per web session with its landing page, views and orders.
WITH starts AS (
    SELECT website_session_id, created_at AS started_at, user_id AS customer_id,
        coalesce(nullif(lower(trim(utm_source, ' ')), ''), 'direct') AS channel, device_type
    FROM website_sessions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY website_session_id
        ORDER BY started_at NULLS LAST, customer_id NULLS FIRST, channel, device_type NULLS FIRST)
),
views AS (
    SELECT website_session_id,
        list(page ORDER BY created_at, website_pageview_id, page NULLS LAST)[1] AS landing_page,
        count(DISTINCT website_pageview_id) AS view_count
    FROM (SELECT *, lower(split_part(pageview_url, '?', 1)) AS page FROM website_pageviews)
    WHERE created_at IS NOT NULL
    GROUP BY 1
),
bought AS (
    SELECT website_session_id, count(DISTINCT order_id) AS order_count, sum(price_usd) AS revenue
    FROM (SELECT DISTINCT * FROM shop_orders)
    GROUP BY 1
)
SELECT
    starts.*,
    landing_page,
    coalesce(view_count, 0) AS view_count,
    coalesce(order_count, 0) AS order_count,
    coalesce(revenue, 0) AS revenue
FROM starts
LEFT JOIN views USING (website_session_id)
LEFT JOIN bought USING (website_session_id)
