WITH $lines
SELECT file_id, line_no, status, $event_fields FROM raw_events
