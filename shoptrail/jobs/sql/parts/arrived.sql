-- Each event with its minute and the latest time among the events that landed strictly before it.
arrivals AS (
    SELECT landed_at, max(max(ts)) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM timed
    GROUP BY landed_at
),
arrived AS (SELECT *, $minute FROM timed JOIN arrivals USING (landed_at))
