checked AS (
    SELECT
        enriched.*,
        list_count([event_id, event_time, user_id, session_id, event_type, page, device_type, country]) < 8
            AS missing_field,
        event_time IS NOT NULL AND ts IS NULL AS bad_time,
        event_type IS NOT NULL AND field_value IS NULL AS unknown_type,
        list_count([product_id, category, price::VARCHAR, quantity::VARCHAR]) AS product_fields,
        coalesce(needs_product AND product_fields < 4, false) AS lacks_product,
        coalesce(NOT needs_product AND product_fields > 0, false) AS stray_product,
        lacks_product OR stray_product AS product_mismatch
    FROM enriched
    LEFT JOIN event_vocabulary ON field_name = 'event_type' AND field_value = event_type
)
