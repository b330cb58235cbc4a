WITH $events,
began AS (SELECT session_id, min(ts) AS reached FROM timed WHERE session_id IS NOT NULL GROUP BY 1),
viewing AS (
    SELECT session_id, min(ts) AS reached FROM timed JOIN began USING (session_id)
    WHERE event_type = 'product_view' AND ts >= began.reached GROUP BY 1
),
adding AS (
    SELECT session_id, min(ts) AS reached FROM timed JOIN viewing USING (session_id)
    WHERE event_type = 'cart_add' AND ts >= viewing.reached GROUP BY 1
),
paying AS (
    SELECT session_id, min(ts) AS reached FROM timed JOIN adding USING (session_id)
    WHERE event_type = 'checkout' AND ts >= adding.reached GROUP BY 1
),
buying AS (
    SELECT session_id, min(ts) AS reached FROM timed JOIN paying USING (session_id)
    WHERE event_type = 'purchase' AND ts >= paying.reached GROUP BY 1
)
SELECT
    began.reached::DATE AS session_date,
    count(*) AS sessions,
    count(viewing.reached) AS viewed,
    count(adding.reached) AS carted,
    count(paying.reached) AS checked_out,
    count(buying.reached) AS purchased
FROM began
LEFT JOIN viewing USING (session_id)
LEFT JOIN adding USING (session_id)
LEFT JOIN paying USING (session_id)
LEFT JOIN buying USING (session_id)
GROUP BY 1
