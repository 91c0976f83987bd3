-- The pairs of items in at least three baskets, by plain enumeration.
WITH members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY item_id) AS own FROM {{basket_members}})
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets, a.own AS baskets_a, b.own AS baskets_b,
       (SELECT count(DISTINCT (user_id, day)) FROM members) AS all_baskets
FROM members a JOIN members b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.own, b.own
HAVING count(*) >= 3
