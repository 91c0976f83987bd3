"""CLI commands. Each function's parameters become its options, and any returned DataFrame becomes its output.

Streaming commands run until stopped. With `once`, they process the available data and exit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.clock import to_utc
from tillstream.jobs import archive_repair, archive_upkeep, view_runs
from tillstream.jobs.decoding import decode_messages
from tillstream.operators.consumers import PartitionOffsets, get_committed_offsets
from tillstream.operators.orders import encode
from tillstream.operators.serving import DailyMetrics
from tillstream.operators.views import register
from tillstream.plans.catalog import all_queries
from tillstream.schema import (
    COUNTER_TTL,
    FLUSH_INTERVAL,
    METRICS,
    ORDER_SCHEMA,
    REFRESH_INTERVAL,
    TOP_ITEMS,
)
from tillstream.sources.archive import Archive
from tillstream.sources.counter_store import CounterStore
from tillstream.sources.store import Store
from tillstream.sources.tables import SCHEMAS, read_versions
from tillstream.sources.topic import Topic
from tillstream.sources.view_store import ViewStore
from tillstream.streaming.archiver import PREVIOUS_WRITER_GROUP_ID, Archiver
from tillstream.streaming.dashboard import start_dashboard
from tillstream.streaming.echo import start_echo
from tillstream.streaming.periodic_archiver import PeriodicArchiver
from tillstream.streaming.runner import running
from tillstream.streaming.speed import start_counters
from tillstream.streaming.view_follower import start_incremental_view_updates
from tillstream.system import OrderAnalytics

Pairs = Sequence[tuple[str, str]]


def publish(spark: SparkSession, orders: str, topic: Topic) -> None:
    """Publish a Parquet table of orders as JSON messages."""
    topic.publish(encode(spark.read.schema(ORDER_SCHEMA).parquet(orders)))


def decode(
    spark: SparkSession, topic: Topic, target: str, strict: bool = False
) -> None:
    """Store the topic's messages as typed orders, recording invalid messages with a reject reason."""
    decode_messages(topic.read(spark), Store(spark, target), strict)


def echo(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    sink: str = "console",
    sink_options: Pairs = (),
    interval: timedelta = REFRESH_INTERVAL,
    once: bool = False,
) -> None:
    """Forward every message unchanged to another sink."""
    start_echo(
        topic.stream(spark),
        checkpoint,
        sink,
        dict(sink_options),
        None if once else interval,
    ).awaitTermination()


def write_archive(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    interval: timedelta = FLUSH_INTERVAL,
    once: bool = False,
    folder_by: Literal["arrival", "flush"] = "arrival",
    offsets: str | None = None,
    group: str = PREVIOUS_WRITER_GROUP_ID,
) -> None:
    """Stream the topic into the gzip JSON-lines archive."""
    start_offsets = (
        None if offsets is None else _read_committed_positions(spark, offsets, group)
    )
    Archiver(Archive(spark, archive), folder_by).start(
        topic, None if once else interval, start_offsets
    ).awaitTermination()


def write_flushes(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    interval: timedelta = FLUSH_INTERVAL,
    once: bool = False,
) -> None:
    """Stream the topic into the archive, writing one file per arrival-time interval."""
    archiver = PeriodicArchiver(Archive(spark, archive), interval)
    archiver.start(topic, None if once else interval).awaitTermination()
    archiver.finish()


def repair_archive(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    offsets: str,
    group: str = PREVIOUS_WRITER_GROUP_ID,
) -> DataFrame:
    """Restore and list committed messages that are missing from the archive. Idempotent."""
    return archive_repair.repair(
        Archive(spark, archive),
        topic.read(spark),
        _read_committed_positions(spark, offsets, group),
    )


def count(
    spark: SparkSession,
    topic: Topic,
    counters: str,
    lifetime: timedelta = COUNTER_TTL,
    interval: timedelta = REFRESH_INTERVAL,
    once: bool = False,
    from_start: bool = False,
    forget_expired: bool = False,
) -> None:
    """Update the live counters from the topic. By default, the first run skips existing messages."""
    store = CounterStore(spark, counters)
    skip_before = None if from_start else to_utc()
    trigger = None if once else interval
    start_counters(
        topic, store, lifetime, trigger, skip_before, forget_expired
    ).awaitTermination()


def create_views(spark: SparkSession, views: str, data: str | None = None) -> None:
    """Create the three view tables if they do not exist, and optionally import version tables from a data directory."""
    store = ViewStore(spark, views)
    store.create()
    if data is not None:
        store.import_versions(read_versions(spark, data))


def build(spark: SparkSession, archive: str, views: str, strict: bool = False) -> None:
    """Compute the views from the full archive and upsert them."""
    view_runs.build(Archive(spark, archive), ViewStore(spark, views), strict)


def recompute(
    spark: SparkSession, archive: str, views: str, strict: bool = False
) -> None:
    """Build the views, compact them and report their row counts. Safe to retry after a failure."""
    view_runs.recompute(Archive(spark, archive), ViewStore(spark, views), strict)


def refresh(spark: SparkSession, archive: str, views: str) -> None:
    """Incrementally update the views from unprocessed archive files."""
    view_runs.refresh(Archive(spark, archive), ViewStore(spark, views))


def follow(
    spark: SparkSession,
    archive: str,
    views: str,
    interval: timedelta = FLUSH_INTERVAL,
    once: bool = False,
) -> None:
    """Continuously update the views as new archive files arrive."""
    source = Archive(spark, archive)
    store = ViewStore(spark, views)
    start_incremental_view_updates(
        source, store, view_runs.FILES_PER_REFRESH_RUN, None if once else interval
    ).awaitTermination()


def backfill(
    spark: SparkSession, archive: str, views: str, first_day: date, last_day: date
) -> None:
    """Recompute a range of event days, including late-arriving orders."""
    view_runs.backfill(
        Archive(spark, archive), ViewStore(spark, views), first_day, last_day
    )


def compact_views(spark: SparkSession, views: str) -> None:
    """Compact the views to one row per key."""
    view_runs.compact_store(ViewStore(spark, views))


def compact_counters(
    spark: SparkSession, counters: str, now: datetime | None = None
) -> None:
    """Compact the counter log, dropping expired counters."""
    CounterStore(spark, counters).compact(now)


def unused_folders(spark: SparkSession, store: str) -> None:
    """List the store directories superseded by compaction, without deleting them."""
    for folder in Store(spark, store).superseded_folders():
        print(folder)


def compact_archive(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Write a compacted copy of the archive and report per-partition counts."""
    return archive_upkeep.compact(
        Archive(spark, archive).lines(), Archive(spark, target)
    )


def order_table(spark: SparkSession, archive: str, target: str) -> None:
    """Convert the archive to a typed order table partitioned by event day."""
    archive_upkeep.write_order_table(Archive(spark, archive), Store(spark, target))


def serve(
    spark: SparkSession,
    metric: str,
    views: str,
    counters: str,
    days: Sequence[date] | None = None,
    limit: int = TOP_ITEMS,
    now: datetime | None = None,
) -> DataFrame:
    """Return a metric as one document with `day` and `data` per requested day. Defaults to today."""
    selected_metrics = [candidate for candidate in METRICS if candidate.name == metric]
    return (
        _load_metrics(spark, views, counters, days, now)
        .envelopes(limit, selected_metrics)
        .toDF("day", "data")
        .orderBy("day")
    )


def snapshot(
    spark: SparkSession, views: str, counters: str, now: datetime | None = None
) -> DataFrame:
    """Return today's three metrics as chart series."""
    return (
        _load_metrics(spark, views, counters, None, now)
        .series()
        .orderBy("metric", "position")
    )


def dashboard(
    spark: SparkSession,
    views: str,
    counters: str,
    target: str,
    interval: timedelta = REFRESH_INTERVAL,
) -> None:
    """Periodically refresh a table with today's chart series."""
    target_store = Store(spark, target)
    start_dashboard(
        ViewStore(spark, views), CounterStore(spark, counters), target_store, interval
    ).awaitTermination()


def sql(
    spark: SparkSession, statement: str, views: str, parameters: Pairs = ()
) -> DataFrame:
    """Run Spark SQL on the current rows of the views, with `:name` markers bound to parameters."""
    register(ViewStore(spark, views).versions())
    return spark.sql(statement, args=dict(parameters))


def run(
    spark: SparkSession,
    topic: Topic,
    root: str,
    lifetime: timedelta = COUNTER_TTL,
    once: bool = False,
    now: datetime | None = None,
    forget_expired: bool = False,
) -> DataFrame:
    """Run the full pipeline: archive the topic, update the counters, recompute the views and refresh the dashboard."""
    pipeline = OrderAnalytics(spark, topic, root, lifetime, forget_expired)
    pipeline.catch_up()
    pipeline.recompute()
    if not once:
        spark.streams.resetTerminated()
        with pipeline.ingesting(), running(
            pipeline.start_dashboard(clock=lambda: to_utc(now))
        ):
            spark.streams.awaitAnyTermination()
    return pipeline.metrics(now=now).series().orderBy("metric", "position")


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return all_queries()[name](spark, data)


def _read_committed_positions(
    spark: SparkSession, offsets: str, group: str
) -> PartitionOffsets:
    return get_committed_offsets(
        spark.read.schema(SCHEMAS["consumer_offsets"]).parquet(offsets), group
    )


def _load_metrics(
    spark: SparkSession,
    views: str,
    counters: str,
    days: Sequence[date] | None,
    now: datetime | None,
) -> DailyMetrics:
    return DailyMetrics.for_days(
        ViewStore(spark, views).versions(),
        CounterStore(spark, counters).log(),
        days,
        now,
    )


COMMANDS = (
    publish,
    decode,
    echo,
    write_archive,
    write_flushes,
    repair_archive,
    count,
    create_views,
    build,
    recompute,
    refresh,
    follow,
    backfill,
    compact_views,
    compact_counters,
    unused_folders,
    compact_archive,
    order_table,
    serve,
    snapshot,
    dashboard,
    sql,
    run,
    query,
)
