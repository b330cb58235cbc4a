objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND ltrim(raw_line) LIKE '{%' THEN raw_line::JSON END AS body
    FROM lines
),
raw_events AS (
    SELECT
        file_id,
        line_no,
        landed_at,
        body ->> 'event_id' AS event_id,
        body ->> 'event_time' AS event_time,
        body ->> 'user_id' AS user_id,
        body ->> 'session_id' AS session_id,
        body ->> 'event_type' AS event_type,
        body ->> 'page' AS page,
        body ->> 'product_id' AS product_id,
        body ->> 'category' AS category,
        body ->> 'device_type' AS device_type,
        body ->> 'country' AS country,
        CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> 'price' AS DOUBLE) END AS price,
        CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> 'quantity' AS INTEGER) END AS quantity,
        CASE
            WHEN body IS NULL THEN 'broken'
            WHEN price IS NULL AND (body ->> 'price') IS NOT NULL THEN 'mistyped'
            WHEN quantity IS NULL AND (body ->> 'quantity') IS NOT NULL THEN 'mistyped'
            ELSE 'ok'
        END AS status
    FROM objects
)
