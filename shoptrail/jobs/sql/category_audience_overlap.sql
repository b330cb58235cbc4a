-- The job estimates the distinct counts that are exact here.
WITH audiences AS (
    SELECT category, list(DISTINCT user_id) AS users
    FROM shop_events
    WHERE category IS NOT NULL AND user_id IS NOT NULL
    GROUP BY category
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    len(a.users) AS users_a,
    len(b.users) AS users_b,
    len(list_intersect(a.users, b.users)) AS shared_users
FROM audiences AS a JOIN audiences AS b ON a.category < b.category
