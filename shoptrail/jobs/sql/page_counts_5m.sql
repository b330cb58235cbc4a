WITH $events
SELECT $five_minutes, page, count(*) AS page_views FROM timed GROUP BY ALL
