WITH $events,
spans AS (
    SELECT date_trunc('minute', min(ts)) AS first_minute, date_trunc('minute', max(ts)) AS last_minute
    FROM timed WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT
    window_start,
    count(*) AS open_sessions,
    count(*) FILTER (window_start = first_minute) AS started,
    count(*) FILTER (window_start = last_minute) AS ended
FROM (SELECT *, unnest(generate_series(first_minute, last_minute, INTERVAL 1 MINUTE)) AS window_start FROM spans)
GROUP BY 1
