WITH $events
SELECT
    ts::DATE AS activity_date,
    product_id,
    count(*) AS product_views,
    sum(count(*)) OVER (PARTITION BY activity_date)::BIGINT AS day_views
FROM timed
WHERE event_type = 'product_view' AND product_id IS NOT NULL
GROUP BY 1, 2
QUALIFY 100 * product_views >= day_views
