raw_events AS (SELECT * FROM shop_events),
$enriched,
timed AS (SELECT * FROM enriched WHERE ts IS NOT NULL)
