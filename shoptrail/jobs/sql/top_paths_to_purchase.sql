WITH $events,
$first_purchases,
changes AS (
    SELECT session_id, ts, page
    FROM with_purchase
    WHERE ts < purchase_ts AND page IS NOT NULL
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY session_id ORDER BY ts, page)
),
paths AS (
    SELECT array_to_string(list_reverse(list(page ORDER BY ts DESC, page DESC)[:5]), ' > ') AS page_path
    FROM changes
    GROUP BY session_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, page_path)::INTEGER AS rank_no, page_path, count(*) AS sessions
FROM paths
GROUP BY page_path
QUALIFY rank_no <= 50
