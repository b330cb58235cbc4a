WITH $events,
kept AS (FROM timed WHERE session_id IS NOT NULL),
adds AS (
    SELECT session_id, ts AS cart_ts, ts + INTERVAL 30 MINUTE AS deadline_ts, min(user_id) AS user_id
    FROM kept WHERE event_type = 'cart_add' GROUP BY ALL
)
FROM adds
WHERE deadline_ts + INTERVAL 10 MINUTE < (SELECT date_trunc('millisecond', max(ts)) FROM kept)
    AND NOT EXISTS (
        FROM kept
        WHERE kept.session_id = adds.session_id
            AND ts BETWEEN cart_ts AND deadline_ts
            AND (event_type = 'purchase' OR event_type = 'cart_add' AND ts > cart_ts)
    )
