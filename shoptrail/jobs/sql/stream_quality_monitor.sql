WITH $events,
$checked
SELECT
    date_trunc('hour', landed_at) AS landed_hour,
    device_type,
    count(*) AS events,
    count(*) FILTER (missing_field) AS missing_field,
    count(*) FILTER (bad_time) AS bad_time,
    count(*) FILTER (unknown_type) AS unknown_type,
    count(*) FILTER (product_mismatch) AS product_mismatch,
    count(*) FILTER (missing_field OR bad_time OR unknown_type OR product_mismatch) AS bad_events
FROM checked
GROUP BY 1, 2
