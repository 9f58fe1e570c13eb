WITH RECURSIVE lists AS MATERIALIZED (
    SELECT user_id, neighbor_user FROM (${knn_self_join})
), mutual AS MATERIALIZED (
    SELECT user_id, neighbor_user FROM lists INTERSECT SELECT neighbor_user, user_id FROM lists
), reachable (user_id, member) AS (
    SELECT * FROM mutual
    UNION
    SELECT reachable.user_id, neighbor_user FROM reachable JOIN mutual ON mutual.user_id = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size, links
FROM reachable
JOIN (SELECT user_id, (count(*) - 1)::INTEGER AS links FROM mutual GROUP BY user_id) USING (user_id)
GROUP BY user_id, links
