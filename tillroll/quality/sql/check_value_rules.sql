-- How many rows break each rule on values, and how many it cannot decide.
WITH verdicts (table_name, rule, sound) AS (
    SELECT 'shop_orders', 'time_is_no_placeholder',
        coalesce(list(created_at >= '1971-01-01'), []) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'has_items',
        coalesce(list(items_purchased >= 1), []) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'total_is_positive',
        coalesce(list(price_usd > 0), []) FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'flag_is_0_or_1',
        coalesce(list(is_primary_item BETWEEN 0 AND 1), []) FROM order_items
    UNION ALL
    SELECT 'order_items', 'price_is_positive',
        coalesce(list(price_usd > 0), []) FROM order_items
    UNION ALL
    SELECT 'order_items', 'price_covers_cost',
        coalesce(list(cogs_usd <= price_usd), []) FROM order_items
    UNION ALL
    SELECT 'order_item_refunds', 'amount_is_positive',
        coalesce(list(refund_amount_usd > 0), []) FROM order_item_refunds
    UNION ALL
    SELECT 'website_sessions', 'device_is_known',
        coalesce(list(device_type IN ('desktop', 'mobile', 'tablet')), []) FROM website_sessions
    UNION ALL
    SELECT 'wholesale_orders', 'status_is_known',
        coalesce(list(status IN ('completed', 'complete', 'shipped', 'pending', 'cancelled')), []) FROM wholesale_orders
    UNION ALL
    SELECT 'wholesale_order_items', 'quantity_is_positive',
        coalesce(list(quantity >= 1), []) FROM wholesale_order_items
)
SELECT
    table_name,
    rule,
    len(sound) AS row_count,
    len(list_filter(sound, lambda verdict: NOT verdict)) AS failing_rows,
    len(list_filter(sound, lambda verdict: verdict IS NULL)) AS undecided_rows,
    failing_rows = 0 AS passed
FROM verdicts
