WITH $events,
expired AS (
    FROM enriched
    WHERE user_id IS NOT NULL
    QUALIFY max(landed_at) OVER (PARTITION BY user_id) + INTERVAL 168 HOUR < (SELECT max(landed_at) FROM enriched)
),
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM expired)
        OR (user_id IS NULL AND session_id IN (SELECT session_id FROM expired)) AS is_erased
    FROM enriched
)
SELECT $event_fields, landed_at
FROM (
    SELECT * REPLACE (if(is_erased, NULL, user_id) AS user_id, if(is_erased, NULL, session_id) AS session_id)
    FROM marked
)
