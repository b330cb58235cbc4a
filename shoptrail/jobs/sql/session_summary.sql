WITH $events
SELECT
    session_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS events,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (event_type = 'cart_add') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(worth), 0) AS revenue,
    first(page ORDER BY ts, page) FILTER (page IS NOT NULL) AS entry_page,
    last(page ORDER BY ts, page) FILTER (page IS NOT NULL) AS exit_page
FROM timed
WHERE session_id IS NOT NULL
GROUP BY session_id
