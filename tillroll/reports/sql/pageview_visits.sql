-- Each session's page views, cut into visits at pauses of over 30 minutes.
WITH views AS (
    SELECT *, lower(split_part(pageview_url, '?', 1)) AS page
    FROM (SELECT DISTINCT * FROM website_pageviews)
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
),
marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER timeline + INTERVAL 30 MINUTE, true) AS starts
    FROM views
    WINDOW timeline AS (PARTITION BY website_session_id ORDER BY created_at)
),
numbered AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY website_session_id ORDER BY created_at) AS visit_number
    FROM marked
)
SELECT
    website_session_id,
    visit_number,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS view_count,
    count(*) = 1 AS is_bounce,
    list(page ORDER BY created_at, website_pageview_id, page NULLS LAST)[1] AS entry_page
FROM numbered
GROUP BY 1, 2
