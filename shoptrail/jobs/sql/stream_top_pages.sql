WITH $events,
$delivered,
counts AS (SELECT $five_minutes, page, count(*) AS page_views FROM delivered WHERE $in_time_and_closed GROUP BY ALL)
$top_three_pages
