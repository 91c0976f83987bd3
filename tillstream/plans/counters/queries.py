"""Queries for the speed layer's live counters and their reconciliation with the batch views."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import handoff
from tillstream.operators import counters, layers
from tillstream.plans import scratch, timeline
from tillstream.schema import COUNTER_KEY, COUNTER_TTL
from tillstream.sources.replay import Replay
from tillstream.sources.tables import read_table, read_valid_orders
from tillstream.sources.topic import FolderTopic
from tillstream.streaming.speed import start_counters


def speed_counters_stream(
    spark: SparkSession, data_dir: str, lifetime: timedelta = COUNTER_TTL
) -> DataFrame:
    """Stream the topic into counters with a TTL, and return each counter's last published value and expiry time."""
    return _run_counter_stream(
        spark, Replay(read_table(spark, data_dir, "order_messages")), lifetime
    )


def speed_restart(
    spark: SparkSession,
    data_dir: str,
    start_at: datetime = timeline.COUNTERS_START,
    stop_at: datetime = timeline.COUNTERS_STOP,
) -> DataFrame:
    """Run the counter stream from `start_at`, restart it at `stop_at`, and return each counter's final state."""
    replay = Replay(read_table(spark, data_dir, "order_messages"), stop_at)
    return _run_counter_stream(spark, replay, COUNTER_TTL, skip_before=start_at)


def counter_expiry_replay(
    spark: SparkSession, data_dir: str, lifetime: timedelta = COUNTER_TTL
) -> DataFrame:
    """Reconstruct each counter's lifecycles, from creation to expiry, from the order history."""
    return counters.replay(read_valid_orders(spark, data_dir), lifetime)


def counter_export(
    spark: SparkSession, data_dir: str, now: datetime = timeline.NOW
) -> DataFrame:
    """Export the live counters as key-value entries with their remaining TTL in seconds."""
    return counters.export_live_counters(
        read_table(spark, data_dir, "counter_log"), now
    )


def compact_counter_log(
    spark: SparkSession, data_dir: str, now: datetime = timeline.NOW
) -> DataFrame:
    """Compact the counter log, keeping only unexpired counters, and return the new log."""
    store = scratch.new_counters(spark)
    store.import_log(read_table(spark, data_dir, "counter_log"))
    store.compact(now)
    return store.log()


def layer_handoff_metrics(
    spark: SparkSession, data_dir: str, cutoff: datetime = timeline.HANDOFF
) -> DataFrame:
    """Return each key's batch and speed layer values, split at an arrival-time cutoff so the layers do not overlap."""
    orders = read_valid_orders(spark, data_dir)
    store = scratch.new_views(spark)
    handoff.run_batch_until(orders, store, cutoff)
    return handoff.metrics_after_handoff(orders, store)


def layer_error_audit(
    spark: SparkSession,
    data_dir: str,
    batch_run_at: datetime = timeline.LAST_BATCH_RUN,
    now: datetime = timeline.NOW,
) -> DataFrame:
    """Measure double counting and expiry losses when the batch and speed layers are naively summed."""
    return layers.audit_layer_errors(
        read_valid_orders(spark, data_dir), batch_run_at, now
    )


def _run_counter_stream(
    spark: SparkSession,
    replay: Replay,
    lifetime: timedelta,
    skip_before: datetime | None = None,
) -> DataFrame:
    topic = FolderTopic(replay.folder)
    store = scratch.new_counters(spark)
    replay.run(
        lambda: start_counters(
            topic, store, lifetime, skip_before=skip_before
        ).awaitTermination()
    )
    return counters.current(store.log()).select(*COUNTER_KEY, "value", "expires_at")
