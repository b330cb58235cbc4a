WITH $lines,
$enriched
SELECT
    CASE
        WHEN status = 'broken' THEN 'broken'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN list_count([event_id, user_id, session_id, event_type, page, device_type, country]) < 7
            THEN 'missing_field'
        ELSE 'stored'
    END AS outcome,
    strftime(ts, '%Y-%m-%d') AS event_date,
    hour(ts)::INTEGER AS event_hour,
    count(*) AS line_count,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(worth), 0) AS revenue
FROM enriched
GROUP BY 1, 2, 3
