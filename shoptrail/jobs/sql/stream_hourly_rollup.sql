WITH $events,
$delivered,
closed AS (SELECT $minute, last_watermark, $kpis FROM delivered WHERE $in_time_and_closed GROUP BY 1, 2, 3)
SELECT
    date_trunc('hour', closed.window_start) AS window_start,
    date_trunc('hour', closed.window_start) + INTERVAL 1 HOUR AS window_end,
    sum(closed.events)::BIGINT AS events,
    sum(purchases)::BIGINT AS purchases,
    sum(revenue) AS revenue,
    count(*) AS active_minutes,
    first(closed.window_start ORDER BY closed.events DESC, closed.window_start) AS peak_minute,
    max(closed.events) AS peak_events
FROM closed
WHERE date_trunc('hour', closed.window_start) + INTERVAL 1 HOUR <= last_watermark
GROUP BY 1, 2
