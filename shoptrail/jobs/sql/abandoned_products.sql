WITH $events,
last_adds AS (
    FROM timed
    WHERE event_type = 'cart_add' AND session_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY ts DESC, price * quantity DESC) = 1
),
outcomes AS (
    SELECT *, NOT EXISTS (
        FROM timed AS buys
        WHERE buys.event_type = 'purchase'
            AND buys.session_id = last_adds.session_id
            AND buys.product_id = last_adds.product_id
            AND buys.ts >= last_adds.ts
    ) AS is_abandoned
    FROM last_adds
)
SELECT
    ts::DATE AS activity_date,
    product_id,
    count(*) AS carts,
    count(*) FILTER (is_abandoned) AS abandoned_carts,
    coalesce(sum(price * quantity) FILTER (is_abandoned), 0) AS abandoned_value
FROM outcomes
GROUP BY 1, 2
