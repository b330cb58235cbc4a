WITH $events,
$checked
SELECT
    $event_fields,
    landed_at,
    concat_ws(
        ',',
        CASE WHEN missing_field THEN 'missing_field' END,
        CASE WHEN bad_time THEN 'bad_time' END,
        CASE WHEN unknown_type THEN 'unknown_type' END,
        CASE WHEN product_mismatch THEN 'product_mismatch' END
    ) AS reasons
FROM checked
WHERE reasons <> ''
