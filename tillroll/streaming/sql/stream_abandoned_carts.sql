-- The sessions whose last cart view no order followed within an hour.
WITH views AS (
    SELECT *, lower(split_part(pageview_url, '?', 1)) AS page
    FROM website_pageviews
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
),
carts AS (
    SELECT website_session_id, max(created_at) AS last_cart_at,
        count(DISTINCT website_pageview_id) AS cart_views
    FROM views
    WHERE page = '/cart'
    GROUP BY 1
)
SELECT * FROM carts c
WHERE NOT EXISTS (
    FROM views v
    WHERE v.website_session_id = c.website_session_id AND v.page = '/thank-you'
        AND v.created_at BETWEEN c.last_cart_at AND c.last_cart_at + INTERVAL 60 MINUTE
)
