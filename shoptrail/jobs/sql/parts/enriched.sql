enriched AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
        make_timestamp(epoch_us(TRY_CAST(CASE
            WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?') THEN event_time || 'Z'
            WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)') THEN event_time
        END AS TIMESTAMPTZ))) AS ts,
        CASE WHEN event_type = 'purchase' THEN price * quantity ELSE 0 END AS worth
    FROM raw_events
)
