time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end
