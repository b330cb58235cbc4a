SELECT
    window_start,
    window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY page_views DESC, page NULLS LAST)::INTEGER AS rank_no,
    page,
    page_views
FROM counts
QUALIFY rank_no <= 3
