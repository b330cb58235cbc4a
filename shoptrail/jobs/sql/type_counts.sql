WITH $events,
listed AS (SELECT field_value AS event_type FROM event_vocabulary WHERE field_name = 'event_type'),
counts AS (
    SELECT $minute, listed.event_type, count(*) AS events
    FROM timed LEFT JOIN listed ON timed.event_type = listed.event_type
    GROUP BY ALL
),
zeros AS (
    SELECT window_start, window_end, unnest((SELECT list_append(list(event_type), NULL) FROM listed)), 0
    FROM (SELECT DISTINCT window_start, window_end FROM counts)
)
SELECT window_start, window_end, event_type, sum(events)::BIGINT AS events
FROM (FROM counts UNION ALL FROM zeros)
GROUP BY ALL
