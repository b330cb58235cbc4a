WITH $events,
$delivered
SELECT event_id, user_id, event_type, landed_at, ts AS event_ts, window_end, watermark
FROM (SELECT *, $minute FROM delivered)
WHERE window_end <= watermark
