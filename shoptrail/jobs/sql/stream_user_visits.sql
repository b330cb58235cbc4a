WITH $events,
$visits
SELECT
    user_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(worth), 0) AS revenue
FROM visits
GROUP BY user_id, visit_no
HAVING last_ts + INTERVAL 40 MINUTE <= (SELECT date_trunc('millisecond', max(ts)) FROM visits)
