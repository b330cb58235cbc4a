WITH $events,
steps AS (
    SELECT page AS from_page, lead(page) OVER in_order AS to_page, epoch(lead(ts) OVER in_order - ts) AS took
    FROM timed
    WHERE session_id IS NOT NULL AND page IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY ts, page)
)
SELECT
    from_page,
    to_page,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share,
    avg(took) AS mean_seconds
FROM steps
GROUP BY 1, 2
