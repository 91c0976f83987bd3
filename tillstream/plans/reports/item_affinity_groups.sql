WITH RECURSIVE strong AS MATERIALIZED (SELECT * FROM {{item_pairs}} WHERE baskets * all_baskets >= 2 * baskets_a * baskets_b),
linked AS MATERIALIZED (SELECT item_a AS item_id, item_b AS other FROM strong UNION ALL SELECT item_b, item_a FROM strong),
reached AS (
    SELECT DISTINCT item_id, item_id AS origin FROM {{basket_members}}
    UNION
    SELECT other, origin FROM reached JOIN linked USING (item_id) WHERE origin < other
), named AS (SELECT item_id, min(origin) AS group_id FROM reached GROUP BY item_id)
SELECT item_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.item_id = named.item_id) AS links
FROM named
