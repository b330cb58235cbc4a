WITH $events
SELECT
    session_id,
    product_id,
    adds.event_id AS cart_event_id,
    buys.event_id AS purchase_event_id,
    adds.ts AS cart_ts,
    buys.ts AS purchase_ts
FROM (FROM timed WHERE event_type = 'cart_add') AS adds
JOIN (FROM timed WHERE event_type = 'purchase') AS buys USING (session_id, product_id)
WHERE buys.ts BETWEEN adds.ts AND adds.ts + INTERVAL 30 MINUTE
