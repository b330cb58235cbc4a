WITH $events,
spine AS (
    SELECT midnight + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT ts::DATE::TIMESTAMP AS midnight FROM timed)
),
hourly AS (
    SELECT
        hour_start,
        count(ts) AS events,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        coalesce(sum(worth), 0) AS revenue,
        sum(revenue) OVER (PARTITION BY hour_start::DATE ORDER BY hour_start) AS day_revenue
    FROM spine LEFT JOIN timed ON date_trunc('hour', ts) = hour_start
    GROUP BY hour_start
)
SELECT hourly.*, earlier.revenue AS prior_revenue, earlier.day_revenue AS prior_day_revenue
FROM hourly LEFT JOIN hourly AS earlier ON earlier.hour_start = hourly.hour_start - INTERVAL 24 HOUR
