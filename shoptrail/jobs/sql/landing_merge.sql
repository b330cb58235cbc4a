WITH $lines,
$enriched
SELECT $event_fields, landed_at
FROM enriched ANTI JOIN shop_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_id, line_no) = 1
