WITH $events,
$arrived,
assessed AS (
    SELECT *, window_end + to_minutes(delay_minutes) <= seen AS is_lost
    FROM (SELECT unnest([1, 5, 10, 30, 60, 360, 1440]) AS delay_minutes) LEFT JOIN arrived ON true
)
SELECT
    delay_minutes,
    count(ts) AS events,
    count(*) FILTER (is_lost) AS lost_events,
    count(DISTINCT window_start) FILTER (is_lost) AS windows_affected,
    coalesce(sum(worth) FILTER (is_lost), 0) AS lost_revenue
FROM assessed
GROUP BY 1
