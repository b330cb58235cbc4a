WITH $events,
outcomes AS (
    SELECT min(ts) AS ts, bool_or(event_type = 'purchase') AS purchased
    FROM timed WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT
    $ten_minutes,
    count(*) AS sessions,
    count(*) FILTER (purchased) AS purchase_sessions,
    purchase_sessions / sessions AS session_conversion_rate
FROM outcomes
GROUP BY 1, 2
