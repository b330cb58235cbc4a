count(*) AS events,
count(DISTINCT user_id) AS unique_users,
sum(worth) AS revenue,
count(*) FILTER (event_type = 'purchase') AS purchases,
count(*) FILTER (event_type = 'cart_add') AS cart_adds,
coalesce(purchases / nullif(cart_adds, 0), 0) AS cart_to_purchase_rate
