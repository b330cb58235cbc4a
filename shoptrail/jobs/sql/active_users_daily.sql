WITH $events,
activity AS (
    SELECT DISTINCT user_id, ts::DATE AS seen_on, min(ts::DATE) OVER (PARTITION BY user_id) AS first_seen_on
    FROM timed
    WHERE user_id IS NOT NULL
)
SELECT
    activity_date,
    count(*) FILTER (seen_on = activity_date) AS active_users,
    count(*) FILTER (first_seen_on = activity_date) AS new_users,
    active_users - new_users AS returning_users,
    count(DISTINCT user_id) AS active_users_7d
FROM (SELECT DISTINCT seen_on AS activity_date FROM activity)
JOIN activity ON seen_on BETWEEN activity_date - 6 AND activity_date
GROUP BY 1
