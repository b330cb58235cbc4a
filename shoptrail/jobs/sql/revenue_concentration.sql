WITH ranked AS (
    SELECT
        sum(price * quantity) AS spend,
        1 + 10 * (row_number() OVER (ORDER BY spend DESC) - 1) // count(*) OVER () AS decile,
        sum(spend) OVER () AS all_spend
    FROM shop_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
    GROUP BY user_id
)
SELECT
    decile::INTEGER AS decile,
    count(*) AS buyers,
    sum(spend) AS revenue,
    min(spend) AS min_spend,
    max(spend) AS max_spend,
    CASE WHEN max(all_spend) > 0 THEN revenue / max(all_spend) ELSE 0 END AS revenue_share
FROM ranked
GROUP BY 1
