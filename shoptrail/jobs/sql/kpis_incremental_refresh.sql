WITH $events
SELECT
    $minute,
    $kpis,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM (SELECT *, landed_at::DATE = (SELECT max(landed_at)::DATE FROM enriched) AS is_new FROM timed)
GROUP BY 1, 2
