WITH RECURSIVE $events,
$first_purchases,
steps AS (
    SELECT page, lead(page) OVER (PARTITION BY session_id ORDER BY ts, page) AS to_page, purchase_ts IS NOT NULL AS buys
    FROM with_purchase
    WHERE page IS NOT NULL AND (purchase_ts IS NULL OR ts < purchase_ts)
),
counts AS MATERIALIZED (SELECT *, count(*) AS times FROM steps GROUP BY ALL),
walks (length, page, moves, purchase_chance) AS (
    SELECT DISTINCT 0, page, 0::BIGINT, 0::DOUBLE FROM counts
    UNION ALL
    SELECT
        length + 1,
        counts.page,
        sum(times)::BIGINT,
        sum(times * CASE WHEN to_page IS NULL THEN buys::INTEGER ELSE purchase_chance END) / sum(times)
    FROM counts JOIN walks ON walks.page = coalesce(to_page, counts.page)
    WHERE length < 20
    GROUP BY 1, 2
)
SELECT page, moves, purchase_chance FROM walks WHERE length = 20
