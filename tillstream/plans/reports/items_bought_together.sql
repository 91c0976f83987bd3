SELECT * EXCLUDE (all_baskets), baskets * all_baskets / (baskets_a * baskets_b) AS lift FROM {{item_pairs}}
