-- The job estimates the distinct counts that are exact here.
WITH $events,
periods AS (
    SELECT
        *,
        unnest(['hour', 'day', 'all']) AS grain,
        unnest([date_trunc('hour', ts), date_trunc('day', ts), NULL]) AS period_start
    FROM timed
)
SELECT
    grain,
    period_start,
    count(*) AS events,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT session_id) AS unique_sessions
FROM periods
GROUP BY 1, 2
