WITH $events
SELECT $minute, $kpis FROM timed GROUP BY 1, 2
