-- Each event once for each view, with its window there.
$delivered,
windowed AS (
    SELECT *, 'kpis' AS view_name, $minute FROM delivered
    UNION ALL SELECT *, 'top_pages', $five_minutes FROM delivered
    UNION ALL SELECT *, 'conversion', $ten_minutes FROM delivered
)
