WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id
    FROM user_events
    WHERE user_id <> ''
), links AS (
    SELECT DISTINCT one.user_id, other.user_id AS linked_id
    FROM uses AS one JOIN uses AS other USING (session_id)
), reachable AS (
    SELECT DISTINCT user_id, user_id AS origin FROM uses
    UNION
    SELECT linked_id, origin FROM reachable JOIN links USING (user_id) WHERE origin < linked_id
), members AS (
    SELECT user_id, min(origin) AS cluster_id FROM reachable GROUP BY user_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_users,
        count(DISTINCT session_id) AS cluster_sessions
    FROM members JOIN uses USING (user_id)
    GROUP BY cluster_id
)
SELECT user_id, cluster_id, cluster_users, cluster_sessions
FROM members JOIN clusters USING (cluster_id)
