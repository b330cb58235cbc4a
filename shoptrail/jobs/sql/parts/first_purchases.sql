with_purchase AS (
    SELECT *, min(ts) FILTER (event_type = 'purchase') OVER (PARTITION BY session_id) AS purchase_ts
    FROM timed
    WHERE session_id IS NOT NULL
)
