WITH $events,
members AS (SELECT *, min(ts::DATE) OVER (PARTITION BY user_id) AS cohort_date FROM timed WHERE user_id IS NOT NULL),
cohorts AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM members GROUP BY 1)
SELECT
    cohort_date,
    (ts::DATE - cohort_date)::INTEGER AS day_offset,
    cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    active_users / cohort_users AS retention_rate
FROM members JOIN cohorts USING (cohort_date)
GROUP BY 1, 2, 3
