WITH $events,
placed AS (
    SELECT *, count(*) FILTER (event_type = 'session_start') OVER same_window AS starts_in_window
    FROM timed
    WHERE session_id IS NOT NULL
    WINDOW same_window AS (PARTITION BY session_id, time_bucket(INTERVAL 10 MINUTE, ts))
),
assessed AS (
    SELECT
        min(ts)::DATE AS session_date,
        count(DISTINCT ts) FILTER (event_type = 'session_start') AS starts,
        count(DISTINCT user_id) AS users,
        bool_or(event_type = 'purchase' AND starts_in_window = 0) AS is_split
    FROM placed
    GROUP BY session_id
)
SELECT
    session_date,
    count(*) AS sessions,
    count(*) FILTER (starts = 0) AS no_start,
    count(*) FILTER (starts > 1) AS many_starts,
    count(*) FILTER (users > 1) AS many_users,
    count(*) FILTER (is_split) AS split_conversion
FROM assessed
GROUP BY 1
