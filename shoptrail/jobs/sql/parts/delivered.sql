-- One delivery per day of arrival. Each event gets the watermark that it meets, and the one at the end.
watermarks AS (
    SELECT
        landed_at::DATE AS delivery,
        date_trunc('millisecond', max(max(ts)) OVER earlier) - INTERVAL 10 MINUTE AS watermark,
        date_trunc('millisecond', max(max(ts)) OVER ()) - INTERVAL 10 MINUTE AS last_watermark
    FROM timed
    GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
delivered AS (SELECT * FROM timed JOIN watermarks ON landed_at::DATE = delivery)
