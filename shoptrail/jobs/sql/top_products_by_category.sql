WITH sales AS (
    SELECT
        country,
        category,
        product_id,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(price * quantity), 0) AS revenue
    FROM shop_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    category,
    row_number() OVER (PARTITION BY country, category ORDER BY units DESC, product_id)::INTEGER AS rank_no,
    product_id,
    units,
    revenue
FROM sales
QUALIFY rank_no <= 5
