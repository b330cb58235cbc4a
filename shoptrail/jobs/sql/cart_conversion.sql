WITH $events,
placed AS (SELECT *, $ten_minutes FROM timed WHERE user_id IS NOT NULL)
SELECT
    adds.window_start,
    adds.window_end,
    count(DISTINCT adds.user_id) AS cart_users,
    count(DISTINCT buys.user_id) AS converted_users,
    converted_users / cart_users AS cart_conversion_rate
FROM (FROM placed WHERE event_type = 'cart_add') AS adds
LEFT JOIN (FROM placed WHERE event_type = 'purchase') AS buys
    ON buys.user_id = adds.user_id AND buys.window_start = adds.window_start AND buys.ts >= adds.ts
GROUP BY 1, 2
