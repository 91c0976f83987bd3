"""Sessionization of each user's orders into visits, separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import to_micros, micros_between, period_number
from tillstream.operators import orders
from tillstream.sources.store import Store
from tillstream.streaming.runner import KeyedLog

SESSION_TIMEOUT = timedelta(minutes=30)
VISIT_FRAGMENTS_LOG = KeyedLog("visit_fragments", ("user_id", "period"))


def start_visits(
    events: DataFrame,
    store: Store,
    longest_pause: timedelta = SESSION_TIMEOUT,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Publish per-user aggregates in time buckets of `longest_pause`; `read_visits` merges these fragments.

    A user's orders in one bucket always belong to the same visit, so a fragment can be updated regardless of
    arrival order. Without a watermark, Spark's session window would instead rewrite all visits in every
    micro-batch, and it would send all orders of a shared account to one task.
    """
    store.pin(longest_pause_micros=to_micros(longest_pause))
    valid_orders = orders.with_instant(events).dropna(
        subset=["instant", "user_id", "amount"]
    )
    fragments = valid_orders.groupBy(
        "user_id", period_number(F.col("instant"), longest_pause).alias("period")
    ).agg(
        F.min("instant").alias("first"),
        F.max("instant").alias("last"),
        F.count("*").alias("orders"),
        F.try_sum("amount").alias("revenue"),
    )
    return VISIT_FRAGMENTS_LOG.start(fragments, store, interval)


def read_visits(store: Store) -> DataFrame:
    """Return all visits, including open ones. The input has at most one row per user and period, limiting skew."""
    user_window = Window.partitionBy("user_id").orderBy("period")
    gap_micros = micros_between(F.lag("last").over(user_window), F.col("first"))
    with_boundaries = VISIT_FRAGMENTS_LOG.current(store).withColumn(
        "returns", gap_micros > store.snapshot().notes["longest_pause_micros"]
    )
    with_visit_ids = with_boundaries.withColumn(
        "visit", F.count_if("returns").over(user_window)
    )
    return (
        with_visit_ids.groupBy("user_id", "visit")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("orders").alias("orders"),
            F.try_sum("revenue").try_cast("long").alias("revenue"),
        )
        .drop("visit")
    )
