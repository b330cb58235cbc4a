WITH $events
SELECT $minute, country, $kpis FROM timed GROUP BY 1, 2, 3
