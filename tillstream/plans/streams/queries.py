"""Streaming jobs over typed orders, each run on a replay of the order history in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import counters
from tillstream.plans import scratch
from tillstream.schema import COUNTER_KEY, ORDER_EVENT_SCHEMA
from tillstream.sources.replay import Job, replay_table
from tillstream.sources.tables import read_table, table_path
from tillstream.streaming import closed_hours, dedupe, totals, visits


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of all three metrics with no TTL, including arbitrarily late orders."""
    store = scratch.new_counters(spark)
    _replay_order_events(
        spark, data_dir, lambda events: totals.start_running_totals(events, store)
    )
    return counters.current(store.log()).select(*COUNTER_KEY, "value")


def stream_live_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each day's five best sellers by combining the stream with the stored item view."""
    store = scratch.new_store(spark)
    item_versions = read_table(spark, data_dir, "item_versions")
    _replay_order_events(
        spark,
        data_dir,
        lambda events: totals.start_top_items(events, item_versions, store),
    )
    return totals.TOP_ITEM_RANKING.current(store)


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue per category over a one-hour window that slides every 15 minutes."""
    store = scratch.new_store(spark)
    _replay_order_events(
        spark, data_dir, lambda events: totals.start_sliding_revenue(events, store)
    )
    return totals.REVENUE_WINDOWS.current(store)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's orders into visits."""
    store = scratch.new_store(spark)
    _replay_order_events(
        spark, data_dir, lambda events: visits.start_visits(events, store)
    )
    return visits.read_visits(store)


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, dropping redeliveries that arrive within two hours of each other."""
    store = scratch.new_store(spark)
    _replay_order_events(
        spark,
        data_dir,
        lambda events: dedupe.start_dedupe(events, store),
        in_arrival_order=True,
    )
    return dedupe.read_deduplicated_orders(store)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's totals as published two hours after the hour ends, alongside its late-arriving totals."""
    store = scratch.new_store(spark)
    _replay_order_events(
        spark,
        data_dir,
        lambda events: closed_hours.start_closing_hours(events, store),
        in_arrival_order=True,
    )
    return closed_hours.read_closed_hours(store)


def _replay_order_events(
    spark: SparkSession, data_dir: str, start: Job, in_arrival_order: bool = False
) -> None:
    replay_table(
        spark,
        table_path(data_dir, "order_events"),
        ORDER_EVENT_SCHEMA,
        start,
        in_arrival_order,
    )
