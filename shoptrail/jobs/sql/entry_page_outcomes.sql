WITH $events,
outcomes AS (
    SELECT
        first(page ORDER BY ts, page NULLS LAST, device_type NULLS LAST) AS entry_page,
        first(device_type ORDER BY ts, page NULLS LAST, device_type NULLS LAST) AS device_type,
        min(ts) = max(ts) AS bounced,
        count(*) FILTER (event_type = 'purchase') > 0 AS purchased,
        sum(worth) AS worth
    FROM timed
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT
    entry_page,
    device_type,
    count(*) AS sessions,
    avg(bounced::INTEGER) AS bounce_rate,
    avg(purchased::INTEGER) AS conversion_rate,
    coalesce(sum(worth), 0) AS revenue
FROM outcomes
GROUP BY 1, 2
