WITH $events
SELECT
    landed_at::DATE AS landed_date,
    device_type,
    count(*) AS early_events,
    count(DISTINCT user_id) AS users,
    epoch(max(ts - landed_at)) AS max_lead_seconds,
    count(*) FILTER (ts > landed_at + INTERVAL 10 MINUTE) AS beyond_allowance
FROM timed
WHERE ts > landed_at
GROUP BY 1, 2
