WITH $events,
buys AS (
    SELECT row_number() OVER () AS id, user_id, ts, coalesce(worth, 0) AS worth FROM timed WHERE event_type = 'purchase'
),
credits AS (
    SELECT
        page,
        buys.worth,
        row_number() OVER (PARTITION BY id ORDER BY starts.ts DESC, page) = 1 AS is_last,
        count(*) OVER (PARTITION BY id) AS touches
    FROM buys
    LEFT JOIN (FROM timed WHERE event_type = 'session_start' AND page IS NOT NULL) AS starts
        ON starts.user_id = buys.user_id AND starts.ts BETWEEN buys.ts - INTERVAL 24 HOUR AND buys.ts
)
SELECT page, coalesce(sum(worth) FILTER (is_last), 0) AS last_touch_revenue, sum(worth / touches) AS linear_revenue
FROM credits
GROUP BY page
