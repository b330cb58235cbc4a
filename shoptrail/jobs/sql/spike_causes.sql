WITH $events,
facets AS (
    SELECT
        date_trunc('minute', ts) AS window_start,
        unnest(['all', 'country', 'device_type', 'page']) AS dimension,
        unnest([NULL, country, device_type, page]) AS top_value
    FROM timed
),
rises AS (
    SELECT *, count(*) AS events, 60 * count(*) - coalesce(sum(count(*)) OVER past_hour, 0) AS rise
    FROM facets
    GROUP BY window_start, dimension, top_value
    WINDOW past_hour AS (
        PARTITION BY dimension, top_value ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
),
sharpest AS (
    SELECT window_start, events, rise
    FROM rises
    WHERE dimension = 'all' AND window_start >= (SELECT min(window_start) + INTERVAL 60 MINUTE FROM facets)
    ORDER BY rise DESC, window_start
    LIMIT 20
)
SELECT
    window_start,
    dimension,
    top_value,
    sharpest.events,
    sharpest.rise / 60 AS excess,
    rises.events AS value_events,
    rises.rise / 60 AS value_excess
FROM sharpest JOIN rises USING (window_start)
WHERE dimension <> 'all'
QUALIFY row_number() OVER (PARTITION BY window_start, dimension ORDER BY rises.rise DESC, top_value NULLS LAST) = 1
