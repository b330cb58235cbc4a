WITH $events,
$checked,
listed AS (
    SELECT
        coalesce(list(field_value) FILTER (field_name = 'event_type'), []) AS event_type_values,
        coalesce(list(field_value) FILTER (field_name = 'page'), []) AS page_values,
        coalesce(list(field_value) FILTER (field_name = 'category'), []) AS category_values,
        coalesce(list(field_value) FILTER (field_name = 'device_type'), []) AS device_type_values,
        coalesce(list(field_value) FILTER (field_name = 'country'), []) AS country_values
    FROM event_vocabulary
),
counts AS (
    SELECT
        count(*) AS checked_rows,
        count(*) - count(event_id) AS missing_event_id,
        count(*) - count(event_time) AS missing_event_time,
        count(*) - count(user_id) AS missing_user_id,
        count(*) - count(session_id) AS missing_session_id,
        count(*) - count(event_type) AS missing_event_type,
        count(*) - count(page) AS missing_page,
        count(*) - count(device_type) AS missing_device_type,
        count(*) - count(country) AS missing_country,
        count(*) FILTER (bad_time) AS bad_time,
        count(event_type) FILTER (NOT list_contains(event_type_values, event_type)) AS unknown_event_type,
        count(page) FILTER (NOT list_contains(page_values, page)) AS unknown_page,
        count(category) FILTER (NOT list_contains(category_values, category)) AS unknown_category,
        count(device_type) FILTER (NOT list_contains(device_type_values, device_type)) AS unknown_device_type,
        count(country) FILTER (NOT list_contains(country_values, country)) AS unknown_country,
        count(*) FILTER (lacks_product) AS product_fields_missing,
        count(*) FILTER (stray_product) AS product_fields_unexpected
    FROM checked, listed
)
SELECT rule_name, violations, checked_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE violations)
