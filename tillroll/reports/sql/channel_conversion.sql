-- Sessions, conversion and revenue per month, channel and device.
WITH visits AS (
    SELECT DISTINCT
        website_session_id,
        date_trunc('month', created_at)::DATE AS month,
        coalesce(nullif(lower(trim(utm_source, ' ')), ''), 'direct') AS channel,
        device_type
    FROM website_sessions
    WHERE created_at IS NOT NULL
)
SELECT
    month,
    channel,
    device_type,
    count(DISTINCT v.website_session_id) AS sessions,
    count(DISTINCT o.website_session_id) AS converted_sessions,
    converted_sessions / sessions AS conversion_rate,
    coalesce(sum(price_usd), 0) AS revenue
FROM visits v
LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.website_session_id = v.website_session_id
GROUP BY 1, 2, 3
