SELECT view_name, window_start, window_end, NULL::VARCHAR AS page, $kpis
FROM counted WHERE view_name = 'kpis' GROUP BY 1, 2, 3
UNION ALL BY NAME
SELECT view_name, window_start, window_end, page, count(*) AS page_views
FROM counted WHERE view_name = 'top_pages' GROUP BY 1, 2, 3, 4
UNION ALL BY NAME
SELECT view_name, window_start, window_end, $conversion
FROM counted WHERE view_name = 'conversion' GROUP BY 1, 2, 3
