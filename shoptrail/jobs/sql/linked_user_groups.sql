WITH RECURSIVE
members AS (SELECT DISTINCT session_id, user_id FROM shop_events WHERE user_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT one.user_id, other.user_id AS partner FROM members AS one JOIN members AS other USING (session_id)
),
labelled (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM members
    UNION ALL
    SELECT partner, min(labelled.group_id)
    FROM labelled JOIN links USING (user_id) JOIN recurring.labelled AS known ON known.user_id = partner
    WHERE labelled.group_id < known.group_id
    GROUP BY partner
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_users FROM labelled
