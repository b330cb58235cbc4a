WITH $events,
$delivered,
counts AS (SELECT $minute, country, count(*) AS events FROM delivered WHERE $in_time_and_closed GROUP BY ALL),
looked_back AS (
    SELECT *, window_start - to_minutes(unnest(range(1, 61))) AS earlier_start FROM counts WHERE events >= 5
)
SELECT assessed.window_start, assessed.country, assessed.events, avg(coalesce(earlier.events, 0)) AS baseline_mean
FROM looked_back AS assessed
LEFT JOIN counts AS earlier
    ON earlier.window_start = assessed.earlier_start AND earlier.country IS NOT DISTINCT FROM assessed.country
GROUP BY 1, 2, 3
HAVING assessed.events > round(baseline_mean + 3 * stddev_samp(coalesce(earlier.events, 0)), 9)
