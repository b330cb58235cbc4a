-- The job estimates the distinct counts that are exact here.
WITH $events
SELECT $ten_minutes, $conversion FROM timed GROUP BY 1, 2
