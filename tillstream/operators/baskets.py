"""Market basket analysis. A basket is the set of items that one user ordered on one day.

Most baskets contain two or three items, but a shared walk-in account produces one with most of the menu every
day. Baskets are never truncated or dropped, and wide baskets are never exploded into one row per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators import components, cooccurrence
from tillstream.operators.skew import lookup
from tillstream.workspace import materialize, run_concurrently, get_parallelism

MIN_BASKETS = 3


@dataclass(frozen=True)
class Baskets:
    """Distinct `(basket, item_id)` rows (`members`), with counts per item (`items`) and per basket (`sizes`)."""

    members: DataFrame
    items: DataFrame
    sizes: DataFrame
    count: int

    @classmethod
    def of(cls, orders: DataFrame) -> Baskets:
        """Build baskets from valid orders."""
        user_items = (
            orders.dropna(subset="user_id")
            .select("user_id", "day", "item_id")
            .distinct()
        )
        basket_id = F.concat(F.col("day").cast("string"), "user_id").alias("basket")
        members = materialize(user_items.select(basket_id, "item_id"), "baskets")
        items, sizes = run_concurrently(
            orders.sparkSession,
            lambda: materialize(
                members.groupBy("item_id").agg(F.count("*").alias("baskets")),
                "item-baskets",
            ),
            lambda: materialize(
                members.groupBy("basket").agg(F.count("*").alias("size")),
                "basket-sizes",
            ),
        )
        return cls(members, items, sizes, sizes.count())

    def pairs(self, min_baskets: int = MIN_BASKETS) -> DataFrame:
        """Return the item pairs that co-occur in at least `min_baskets` baskets, with their `lift`."""
        pair_counts = cooccurrence.frequent_pairs(
            self.members, self.items, self.sizes, min_baskets
        )
        observed = F.col("baskets").cast("double") * self.count
        return pair_counts.withColumn(
            "lift", observed / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
        )

    def affinity_groups(
        self, min_baskets: int = MIN_BASKETS, min_lift: int = 2
    ) -> DataFrame:
        """Assign each item to a connected component of high-lift pairs, identified by its smallest item ID."""
        link_summary = cooccurrence.linked_items(
            self.members, self.items, self.sizes, self.count, min_baskets, min_lift
        )
        links = materialize(link_summary, "links")
        degrees = links.groupBy("item_id").agg(F.sum("links").alias("links"))
        edges = (
            links.filter(F.col("anchor") < F.col("item_id"))
            .select("anchor", "item_id")
            .toDF("low", "high")
        )
        roots = components.connected_components(edges).toDF("item_id", "group_id")
        non_root_counts = materialize(
            roots.groupBy("group_id").agg(F.count("*").alias("followers")), "groups"
        )
        joined = self.items.join(roots, "item_id", "left").join(
            degrees, "item_id", "left"
        )
        grouped = joined.withColumn("group_id", F.coalesce("group_id", "item_id"))
        with_counts = lookup(
            grouped,
            non_root_counts,
            ["group_id"],
            ["item_id"],
            "left",
            F.octet_length("group_id"),
        ).fillna(0)
        return with_counts.select(
            "item_id", "group_id", (F.col("followers") + 1).alias("group_size"), "links"
        )

    def frequent_sets(
        self, min_baskets: int = MIN_BASKETS, one_in: int = 1000
    ) -> DataFrame:
        """Return itemsets of two or more items found in at least `min_baskets` baskets, with support >= 1/`one_in`.

        Infrequent items are filtered out before baskets are collected into arrays. This bounds the array size:
        the number of frequent items is at most `one_in` times the mean basket size.
        """
        min_count = max(min_baskets, -(-self.count // one_in))
        frequent_members = self.members.join(
            self.items.filter(F.col("baskets") >= min_count), "item_id", "left_semi"
        )
        transactions = (
            frequent_members.groupBy("basket")
            .agg(F.collect_list("item_id").alias("items"))
            .select("items")
        )
        transactions = materialize(
            transactions.filter(F.size("items") > 1), "item-lists"
        )
        if (num_transactions := transactions.count()) < min_count:
            itemsets = transactions.limit(0).withColumn("freq", F.lit(0).cast("long"))
        else:
            # FP-growth rounds minSupport up to a count; subtract 0.5 so that it cannot overshoot min_count.
            fp_growth = FPGrowth(
                minSupport=(min_count - 0.5) / num_transactions,
                numPartitions=get_parallelism(transactions.sparkSession),
            )
            itemsets = fp_growth.fit(transactions).freqItemsets
        return itemsets.filter(F.size("items") > 1).select(
            F.sort_array("items").alias("item_ids"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            F.try_divide("freq", F.lit(self.count)).alias("support"),
        )
