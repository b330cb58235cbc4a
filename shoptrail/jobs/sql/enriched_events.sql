WITH $events
SELECT
    $event_fields,
    ts AS event_ts,
    strftime(ts, '%Y-%m-%d') AS event_date,
    hour(ts)::INTEGER AS event_hour,
    worth AS revenue
FROM enriched
