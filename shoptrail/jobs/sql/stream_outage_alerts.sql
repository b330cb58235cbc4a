WITH $events,
paused AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY country ORDER BY ts) + INTERVAL 5 MINUTE, true) AS begins
    FROM timed
),
runs AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY country ORDER BY ts) AS run_no FROM paused)
SELECT country, min(ts) AS active_since, max(ts) AS silent_since, count(*) AS events
FROM runs
GROUP BY country, run_no
HAVING silent_since + INTERVAL 15 MINUTE <= (SELECT date_trunc('millisecond', max(ts)) FROM runs)
