WITH $events,
wishes AS (
    SELECT user_id, product_id, min(ts) AS wish_ts
    FROM timed
    WHERE event_type = 'wishlist_add' AND user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2
),
outcomes AS (
    SELECT
        wish_ts,
        bool_or(later.event_type = 'cart_add') AS was_carted,
        bool_or(later.event_type = 'purchase') AS was_purchased
    FROM wishes
    LEFT JOIN timed AS later
        ON later.user_id = wishes.user_id AND later.product_id = wishes.product_id AND later.ts >= wish_ts
    GROUP BY wishes.user_id, wishes.product_id, wish_ts
)
SELECT
    wish_ts::DATE AS wish_date,
    count(*) AS wishes,
    count(*) FILTER (was_carted) AS carted,
    count(*) FILTER (was_purchased) AS purchased,
    count(*) FILTER (was_purchased) / count(*) AS wish_conversion_rate
FROM outcomes
GROUP BY 1
