WITH $events,
sightings AS (
    SELECT product_id, ts, min(price) AS price
    FROM timed
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY 1, 2
),
changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY ts) AS is_new FROM sightings
),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY product_id ORDER BY ts) AS version_no FROM changes)
SELECT
    product_id,
    version_no,
    price,
    min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
    max(ts) AS last_seen_ts
FROM numbered
GROUP BY product_id, version_no, price
