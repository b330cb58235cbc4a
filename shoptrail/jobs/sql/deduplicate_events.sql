WITH $events
SELECT
    $event_fields,
    landed_at,
    count(*) OVER same_id AS copies,
    count(DISTINCT row($event_fields)) OVER same_id > 1 AS conflicting
FROM enriched
WHERE event_id IS NOT NULL
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (same_id ORDER BY landed_at, $event_fields) = 1
UNION ALL
SELECT $event_fields, landed_at, 1, false FROM enriched WHERE event_id IS NULL
