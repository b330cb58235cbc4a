WITH $events,
$visits
SELECT event_id, user_id, ts AS event_ts, visit_no, min(ts) OVER (PARTITION BY user_id, visit_no) AS visit_start
FROM visits
