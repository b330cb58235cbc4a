WITH $landed_events,
$windowed,
counted AS (FROM windowed WHERE $in_time_and_closed)
$views
