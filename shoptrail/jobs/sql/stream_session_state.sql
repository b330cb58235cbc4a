WITH $events
SELECT
    session_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS events,
    CASE
        WHEN bool_or(event_type = 'purchase') THEN 'purchase'
        WHEN bool_or(event_type = 'checkout') THEN 'checkout'
        WHEN bool_or(event_type = 'cart_add') THEN 'cart_add'
        WHEN bool_or(event_type = 'product_view') THEN 'product_view'
        ELSE 'browse'
    END AS furthest_stage,
    coalesce(sum(worth), 0) AS revenue
FROM timed
WHERE session_id IS NOT NULL
GROUP BY session_id
