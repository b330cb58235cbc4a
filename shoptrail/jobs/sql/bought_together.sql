WITH items AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM shop_events
    WHERE event_type = 'purchase' AND session_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT session_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
