WITH $lines,
received AS (
    SELECT file_id, count(*) AS line_count, count(*) FILTER (status = 'broken') AS broken FROM raw_events GROUP BY 1
),
logged AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY written_at, file_id) AS use_no FROM landing_files
)
SELECT
    file_id,
    file_name,
    events_written,
    coalesce(line_count, 0) AS lines_received,
    coalesce(broken, 0) AS broken_lines,
    CASE
        WHEN use_no IS NULL THEN 'unlogged'
        WHEN lines_received = events_written THEN 'complete'
        WHEN lines_received = 0 THEN 'missing'
        WHEN lines_received < events_written THEN 'short'
        ELSE 'long'
    END AS status,
    coalesce(use_no > 1, false) AS name_reused
FROM logged FULL JOIN received USING (file_id)
