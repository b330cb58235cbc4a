-- The job estimates the distinct counts that are exact here.
WITH $events
SELECT $minute, $kpis FROM timed GROUP BY 1, 2
