WITH $events
SELECT
    ts::DATE AS activity_date,
    product_id,
    count(*) FILTER (event_type = 'product_view') AS product_views,
    count(*) FILTER (event_type = 'cart_add') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    coalesce(sum(quantity) FILTER (event_type = 'purchase'), 0)::BIGINT AS units,
    coalesce(sum(worth), 0) AS revenue,
    coalesce(purchases / nullif(cart_adds, 0), 0) AS cart_to_purchase_rate
FROM timed
WHERE product_id IS NOT NULL
GROUP BY 1, 2
