WITH $events,
adds AS (
    SELECT user_id, product_id, ts AS cart_ts, min(price) AS cart_price
    FROM timed WHERE event_type = 'cart_add' GROUP BY ALL
)
SELECT
    event_id,
    buys.user_id,
    buys.product_id,
    price,
    ts AS purchase_ts,
    cart_ts,
    cart_price,
    epoch(ts - cart_ts) AS lag_seconds
FROM (FROM timed WHERE event_type = 'purchase') AS buys
ASOF LEFT JOIN adds ON buys.user_id = adds.user_id AND buys.product_id = adds.product_id AND ts >= cart_ts
