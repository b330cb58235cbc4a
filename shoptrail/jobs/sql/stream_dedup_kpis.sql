WITH $events,
$delivered,
kept AS (
    FROM delivered
    WHERE watermark IS NULL OR ts > watermark
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id, ts, event_type, price, quantity) = 1
)
SELECT
    $minute,
    count(*) AS events,
    sum(worth) AS revenue,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(*) FILTER (event_type = 'cart_add') AS cart_adds
FROM kept
WHERE window_end <= last_watermark
GROUP BY 1, 2
