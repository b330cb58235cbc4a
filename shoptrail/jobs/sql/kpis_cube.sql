WITH $events
SELECT grouping(event_date, country, device_type)::INTEGER AS rollup_level, event_date, country, device_type, $kpis
FROM (SELECT *, strftime(ts, '%Y-%m-%d') AS event_date FROM timed)
GROUP BY CUBE (event_date, country, device_type)
HAVING count(*) > 0
