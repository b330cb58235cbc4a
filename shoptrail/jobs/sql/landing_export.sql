WITH $events
SELECT ts::DATE AS slice_date, $event_fields FROM enriched
