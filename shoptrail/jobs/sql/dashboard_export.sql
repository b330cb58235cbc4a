WITH $events,
counts AS (SELECT $five_minutes, page, count(*) AS page_views FROM timed GROUP BY ALL)
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, strftime(window_start, '%Y-%m-%d') AS event_date, *
FROM counts
