-- The job estimates the distinct counts that are exact here.
WITH $landed_events,
$windowed,
counted AS (FROM windowed)
$views
