WITH $events,
counts AS (SELECT date_trunc('minute', ts) AS window_start, count(*) AS events FROM timed GROUP BY 1),
looked_back AS (
    SELECT *, window_start - to_minutes(unnest(range(1, 61))) AS earlier_start
    FROM counts
    WHERE window_start >= (SELECT min(window_start) + INTERVAL 60 MINUTE FROM counts)
)
SELECT
    assessed.window_start,
    assessed.events,
    avg(coalesce(earlier.events, 0)) AS baseline_mean,
    stddev_samp(coalesce(earlier.events, 0)) AS baseline_stddev,
    assessed.events > round(baseline_mean + 3 * baseline_stddev, 9) AS is_spike
FROM looked_back AS assessed
LEFT JOIN counts AS earlier ON earlier.window_start = assessed.earlier_start
GROUP BY 1, 2
