"""Approximate aggregations with known error bounds, for queries that would otherwise shuffle every order."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import DAYS_PER_WEEK
from tillstream.operators import ordered
from tillstream.operators.quality import with_delay

# 2^15 HyperLogLog registers: at most 32 KB per day, with a standard error of 0.6%.
USER_SKETCH_BITS = 15
# Size of the KLL quantile sketch: a rank error of about 0.07%.
DELAY_SKETCH_SIZE = 4096
DELAY_QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}


def build_user_sketches(orders: DataFrame) -> DataFrame:
    """Build a daily order count and mergeable HyperLogLog `sketch` of users, ignoring orders with no user."""
    # Hash the ID first, because the sketch skips empty strings.
    return (
        orders.dropna(subset="user_id")
        .groupBy("day")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg(F.xxhash64("user_id"), USER_SKETCH_BITS).alias("sketch"),
        )
    )


def active_users(sketches: DataFrame, window_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Estimate distinct users per day and over the trailing `window_days` calendar days from `build_user_sketches`."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    is_same_day = F.col("age") == 0
    estimates = exploded.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.max(F.when(is_same_day, F.col("orders"))).alias("orders"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
            "daily_users"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_users"),
    )
    return estimates.dropna(subset="orders")


def delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median and tail arrival delay per arrival day. Each quantile is an observed value."""
    daily_sketches = (
        with_delay(events)
        .dropna(subset="delay")
        .groupBy("arrival_day")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint("delay", DELAY_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in DELAY_QUANTILES.items()
    }
    return daily_sketches.withColumns(quantiles).drop("sketch")


def find_heavy_hitters(
    orders: DataFrame, min_share: float = 0.02, max_error: float = 0.005
) -> DataFrame:
    """Find the items that may account for `min_share` of a day's units sold, in one pass with bounded memory.

    Each task keeps a Misra-Gries summary of at most 1/`max_error` items per day. The summaries are mergeable
    and undercount by less than `max_error` of the daily total, so every item at or above `min_share` is
    reported, and none below `min_share - max_error`.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must lie between 0 and the share")
    capacity = math.ceil(1 / max_error)
    sales = orders.where(F.col("quantity") > 0).select(
        F.unix_date("day").alias("day"), "item_id", "quantity"
    )
    summaries = sales.mapInPandas(
        lambda batches: _misra_gries_summary(batches, capacity), sales.schema
    )
    daily_summaries = summaries.withColumn("day", F.date_from_unix_date("day"))
    merged = daily_summaries.groupBy("day", "item_id").agg(
        F.sum("quantity").alias("units")
    )
    # The daily total (null item_id) sorts first; at most 1/(min_share - max_error) items can qualify after it.
    max_rows = math.ceil(1 / (min_share - max_error)) + 1
    top_items = ordered.top_n_per_group(
        merged, ["day"], [F.desc("units"), F.asc_nulls_first("item_id")], max_rows
    )
    with_totals = top_items.withColumn(
        "day_quantity", F.max("units").over(Window.partitionBy("day"))
    )
    heavy_hitters = with_totals.where(
        F.col("item_id").isNotNull()
        & (F.col("units") >= (min_share - max_error) * F.col("day_quantity"))
    )
    return heavy_hitters.select(
        "day", "item_id", F.col("units").alias("estimated_quantity"), "day_quantity"
    )


def _misra_gries_summary(
    batches: Iterator[pd.DataFrame], capacity: int
) -> Iterator[pd.DataFrame]:
    """Yield one partition's Misra-Gries item counts, then its exact daily totals with a null `item_id`."""
    counts, totals = [], []
    for batch in batches:
        totals = [
            pd.concat([*totals, batch]).groupby("day", as_index=False)["quantity"].sum()
        ]
        merged = (
            pd.concat([*counts, batch])
            .groupby(["day", "item_id"], as_index=False, sort=False)["quantity"]
            .sum()
        )
        rank = merged.groupby("day")["quantity"].rank(method="first", ascending=False)
        merged["quantity"] -= (
            merged["quantity"]
            .where(rank > capacity, 0)
            .groupby(merged["day"])
            .transform("max")
        )
        counts = [merged[merged["quantity"] > 0]]
    yield from counts
    yield from (total.assign(item_id=None) for total in totals)


def sample_rows(scan: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan with probability 1/`one_in`. Duplicate rows are sampled independently.

    Sampling hashes the row's position in its file. Unlike `DataFrame.sample`, the result does not depend
    on cluster size or on how the files are split into tasks.
    """
    row_hash = F.xxhash64(
        F.lit(seed), "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return scan.where(F.pmod(row_hash, F.lit(one_in)) == 0)


def estimate_totals(sampled_orders: DataFrame, one_in: int) -> DataFrame:
    """Compute unbiased order count and revenue estimates per category from a 1/`one_in` sample of valid orders."""
    return sampled_orders.groupBy("category").agg(
        F.count("*").alias("sampled_rows"),
        (F.count("*") * one_in).alias("estimated_orders"),
        (F.sum("amount") * one_in).try_cast("long").alias("estimated_revenue"),
    )
