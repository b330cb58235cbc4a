WITH $events,
$arrived,
assessed AS (
    SELECT
        *,
        window_end + INTERVAL 10 MINUTE <= max(ts) OVER () AS is_closed,
        is_closed AND (seen IS NULL OR window_end + INTERVAL 10 MINUTE > seen) AS is_appended
    FROM arrived
)
SELECT
    window_start,
    CASE WHEN NOT bool_or(is_closed) THEN 'open' WHEN bool_or(is_appended) THEN 'short' ELSE 'missing' END AS status,
    count(*) AS complete_events,
    count(*) FILTER (is_appended) AS appended_events,
    coalesce(sum(worth) FILTER (NOT is_appended), 0) AS missing_revenue
FROM assessed
GROUP BY window_start
HAVING complete_events <> appended_events
