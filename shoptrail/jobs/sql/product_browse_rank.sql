WITH RECURSIVE $events,
hops AS (
    SELECT product_id AS source, lead(product_id) OVER (PARTITION BY session_id ORDER BY ts, product_id) AS target
    FROM timed
    WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS portion
    FROM hops WHERE source <> target GROUP BY 1, 2
),
scores (iteration, product_id, score) AS (
    SELECT 0, source, 1 / count(*) OVER () FROM hops GROUP BY source
    UNION ALL
    SELECT
        iteration + 1,
        product_id,
        0.15 / count(*) OVER () + 0.85 * (
            coalesce(inflow, 0) + avg(CASE WHEN product_id IN (SELECT source FROM links) THEN 0 ELSE score END) OVER ()
        )
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * portion) AS inflow FROM links JOIN scores ON product_id = source GROUP BY target
    ) ON product_id = target
    WHERE iteration < 15
)
SELECT product_id, score FROM scores WHERE iteration = 15
