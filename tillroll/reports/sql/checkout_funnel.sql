-- The sessions of each month that reach each step of the checkout.
WITH views AS (
    SELECT *, lower(split_part(pageview_url, '?', 1)) AS page
    FROM website_pageviews
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
),
step_0 AS (
    SELECT website_session_id, date_trunc('month', min(created_at))::DATE AS month,
        min(created_at) AS reached_at
    FROM views
    GROUP BY 1
),
step_1 AS (
    SELECT website_session_id, month, min(created_at) AS reached_at
    FROM views JOIN step_0 USING (website_session_id)
    WHERE page = '/catalog' AND created_at >= step_0.reached_at
    GROUP BY 1, 2
),
step_2 AS (
    SELECT website_session_id, month, min(created_at) AS reached_at
    FROM views JOIN step_1 USING (website_session_id)
    WHERE page = '/cart' AND created_at >= step_1.reached_at
    GROUP BY 1, 2
),
step_3 AS (
    SELECT website_session_id, month, min(created_at) AS reached_at
    FROM views JOIN step_2 USING (website_session_id)
    WHERE page = '/shipping' AND created_at >= step_2.reached_at
    GROUP BY 1, 2
),
step_4 AS (
    SELECT website_session_id, month, min(created_at) AS reached_at
    FROM views JOIN step_3 USING (website_session_id)
    WHERE page = '/billing' AND created_at >= step_3.reached_at
    GROUP BY 1, 2
),
step_5 AS (
    SELECT website_session_id, month, min(created_at) AS reached_at
    FROM views JOIN step_4 USING (website_session_id)
    WHERE page = '/thank-you' AND created_at >= step_4.reached_at
    GROUP BY 1, 2
),
reached AS (
    SELECT month, 0 AS step FROM step_0
    UNION ALL SELECT month, 1 FROM step_1
    UNION ALL SELECT month, 2 FROM step_2
    UNION ALL SELECT month, 3 FROM step_3
    UNION ALL SELECT month, 4 FROM step_4
    UNION ALL SELECT month, 5 FROM step_5
),
grid AS (SELECT month, unnest(range(6)) AS step FROM (SELECT DISTINCT month FROM step_0))
SELECT
    g.month,
    g.step,
    ['/catalog', '/cart', '/shipping', '/billing', '/thank-you'][g.step] AS page,
    count(r.step) AS sessions,
    sessions / nullif(lag(sessions) OVER (PARTITION BY g.month ORDER BY g.step), 0) AS step_rate
FROM grid g
LEFT JOIN reached r ON r.month = g.month AND r.step = g.step
GROUP BY g.month, g.step
QUALIFY g.step > 0
