WITH $events,
occupied AS (SELECT DISTINCT country, date_trunc('minute', ts) AS start FROM timed WHERE country IS NOT NULL)
SELECT
    country,
    start + INTERVAL 1 MINUTE AS gap_start,
    lead(start) OVER (PARTITION BY country ORDER BY start) AS gap_end,
    date_diff('minute', gap_start, gap_end) AS empty_minutes
FROM occupied
QUALIFY empty_minutes >= 5
