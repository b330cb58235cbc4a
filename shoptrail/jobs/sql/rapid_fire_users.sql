WITH $events,
paced AS (
    SELECT user_id, ts, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS recent
    FROM timed
    WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS events, max(recent) AS peak_events, first(ts ORDER BY recent DESC, ts) AS peak_ts
FROM paced
GROUP BY user_id
HAVING peak_events >= 20
