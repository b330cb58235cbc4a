WITH $events,
placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM timed
    WHERE event_type = 'purchase'
)
SELECT
    window_start,
    window_start + INTERVAL 60 MINUTE AS window_end,
    category,
    count(*) AS purchases,
    sum(quantity)::BIGINT AS units,
    sum(worth) AS revenue
FROM placed
GROUP BY ALL
