WITH $events,
$first_purchases,
outcomes AS (
    SELECT
        min(ts)::DATE AS session_date,
        count(*) FILTER (event_type = 'search' AND (purchase_ts IS NULL OR ts < purchase_ts)) > 0 AS searched,
        count(purchase_ts) > 0 AS purchased,
        sum(worth) AS worth
    FROM with_purchase
    GROUP BY session_id
)
SELECT
    session_date,
    searched,
    count(*) AS sessions,
    count(*) FILTER (purchased) AS purchase_sessions,
    purchase_sessions / sessions AS session_conversion_rate,
    coalesce(sum(worth), 0) AS revenue
FROM outcomes
GROUP BY 1, 2
