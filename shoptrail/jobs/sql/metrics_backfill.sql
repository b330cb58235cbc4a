WITH $landed_events,
$windowed,
counted AS (FROM windowed)
$views
