-- The job estimates the distinct counts that are exact here.
WITH $events,
$windowed,
counted AS (FROM windowed WHERE window_end <= last_watermark)
$views
