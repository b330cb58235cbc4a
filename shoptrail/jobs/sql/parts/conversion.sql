count(DISTINCT session_id) FILTER (event_type = 'session_start') AS sessions,
count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchase_sessions,
coalesce(purchase_sessions / nullif(sessions, 0), 0) AS session_conversion_rate
