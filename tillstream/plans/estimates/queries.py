"""Approximate queries with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import estimates, orders
from tillstream.plans import scratch
from tillstream.sources.store import Store
from tillstream.sources.tables import read_table, read_valid_orders

SKETCH_TABLE = "user_sketches"


def approx_active_users(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Store a sketch of each day's buyers, and estimate daily and trailing-week active users from the sketches."""
    store = store or scratch.new_store(spark)
    with store.commit() as commit:
        commit.replace(
            SKETCH_TABLE,
            estimates.build_user_sketches(read_valid_orders(spark, data_dir)),
        )
    return estimates.active_users(store.read(SKETCH_TABLE))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival delay per day, for tuning the flush interval and counter TTL."""
    return estimates.delay_quantiles(read_table(spark, data_dir, "order_events"))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter items without keeping a counter for every item."""
    return estimates.find_heavy_hitters(read_valid_orders(spark, data_dir))


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 1
) -> DataFrame:
    """Estimate order count and revenue per category from a deterministic sample."""
    sample = estimates.sample_rows(
        read_table(spark, data_dir, "order_events"), one_in, seed
    )
    return estimates.estimate_totals(orders.filter_valid(sample), one_in)
