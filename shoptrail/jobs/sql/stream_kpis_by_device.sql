-- The job estimates the distinct counts that are exact here.
WITH $events,
$delivered
SELECT $minute, device_type, $kpis FROM delivered WHERE $in_time_and_closed GROUP BY 1, 2, 3
