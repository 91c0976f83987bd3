"""Recommendations of items a user has not ordered yet, based on the orders of similar users.

Users are clustered into preference groups by label propagation on the user-item graph. An item's score is the
share of the user's group that ordered it, smoothed towards its global popularity when the group is small.
Every step is a join or an aggregation of the user-item table, so the cost is linear in its size: users are never
compared pairwise or scored against the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.models.period import Period
from tillstream.operators import ordered
from tillstream.operators.frames import union_all
from tillstream.operators.skew import lookup
from tillstream.workspace import materialize, run_concurrently

# Weight of an item's global popularity prior within a group, as an equivalent number of users.
PRIOR_USERS = 2.0


def suggest(
    orders: DataFrame, history: Period, count: int = 5, propagation_steps: int = 1
) -> DataFrame:
    """Return each user's top `count` items among those ordered in `history`, excluding any they ordered in it.

    More `propagation_steps` produce fewer, broader preference groups.
    """
    training_orders = orders.filter(history.holds(F.col("day"))).dropna(
        subset="user_id"
    )
    user_items = materialize(
        training_orders.groupBy("user_id", "item_id").agg(F.count("*").alias("times")),
        "tried",
    )
    items, num_users = run_concurrently(
        orders.sparkSession,
        lambda: materialize(
            user_items.groupBy("item_id").agg(F.count("*").alias("buyers")), "buyers"
        ),
        lambda: user_items.select("user_id").distinct().count(),
    )
    items = items.select(
        "item_id", F.try_divide("buyers", F.lit(num_users)).alias("reach")
    )
    users = _assign_preference_groups(
        _skew_safe_join(user_items, items, "item_id"), propagation_steps
    )
    groups = materialize(
        users.groupBy("taste").agg(F.count("*").alias("members")), "taste-groups"
    )

    prior = F.col("reach") * PRIOR_USERS
    group_items = _skew_safe_join(
        _skew_safe_join(user_items, users, "user_id")
        .groupBy("taste", "item_id")
        .count(),
        items,
        "item_id",
    )
    group_votes = group_items.select(
        "taste", "item_id", (F.col("count") + prior).alias("votes")
    )
    rank_order = [F.desc("votes"), F.asc("item_id")]
    group_ranks, global_ranks = run_concurrently(
        orders.sparkSession,
        lambda: ordered.with_row_number(group_votes, ["taste"], rank_order),
        lambda: ordered.with_row_number(
            items.select("item_id", prior.alias("votes")), [], rank_order
        ),
    )
    # For a user who has ordered n items, the best new ones are within the top n + count of either ranking.
    positions = ordered.explode_positions(
        _skew_safe_join(users, groups, "taste"),
        F.col("tried") + count,
        spread_by=["user_id"],
    )
    candidates = union_all(
        [
            _skew_safe_join(positions, group_ranks, "taste", "position"),
            _skew_safe_join(positions, global_ranks, "position"),
        ]
    )
    score = F.max(F.col("votes") / (F.col("members") + PRIOR_USERS)).alias("score")
    unseen_items = (
        candidates.groupBy("user_id", "item_id")
        .agg(score)
        .join(user_items, ["user_id", "item_id"], "left_anti")
    )
    top_items = ordered.top_n_per_group(
        unseen_items, ["user_id"], [F.desc("score"), F.asc("item_id")], count
    )
    return top_items.select("user_id", "position", "item_id", "score")


def _skew_safe_join(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Join with skew handling. Any key can be hot: a popular item, the walk-in account, a large group or a top rank."""
    string_bytes = sum(
        F.octet_length(name) for name, dtype in lookup_df.dtypes if dtype == "string"
    )
    return lookup(df, lookup_df, join_keys, df.columns, payload=string_bytes)


def _assign_preference_groups(user_items: DataFrame, steps: int) -> DataFrame:
    """Return `(user_id, taste, tried)`: each user's group label (an item id) and count of distinct items ordered.

    A user's initial label is their item with the highest TF-IDF weight: ordered often, but by few users. In each
    step, every item takes the most common label of its buyers, and every user takes the highest-weighted label of
    their items, which merges similar groups.
    """
    weighted = user_items.withColumn(
        "weight", F.round(-F.col("times") * F.log("reach") * 1000).cast("long")
    )
    user_labels = _top_label(
        weighted.withColumn("taste", F.col("item_id")), "user_id", F.sum("weight")
    )
    for _ in range(steps):
        item_labels = _top_label(
            _skew_safe_join(user_items, user_labels, "user_id"), "item_id", F.count("*")
        )
        user_labels = _top_label(
            _skew_safe_join(weighted, item_labels, "item_id"),
            "user_id",
            F.sum("weight"),
        )
    return user_labels.withColumnRenamed("voters", "tried")


def _top_label(votes: DataFrame, key_col: str, weight: Column) -> DataFrame:
    """Return the label (`taste`) with the highest aggregate `weight` per `key_col`, and that key's total row count."""
    label_weights = votes.groupBy(key_col, "taste").agg(
        weight.alias("strength"), F.count("*").alias("voters")
    )
    best_label = F.max(F.struct("strength", "taste"))["taste"]
    return materialize(
        label_weights.groupBy(key_col).agg(
            best_label.alias("taste"), F.sum("voters").alias("voters")
        ),
        "tastes",
    )
