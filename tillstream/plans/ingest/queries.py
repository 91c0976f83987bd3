"""Order ingestion: publishing, decoding and archiving."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json_text import parse_fields
from tillstream.jobs.decoding import decode_messages
from tillstream.operators import consumers, orders
from tillstream.plans import scratch, timeline
from tillstream.schema import FLUSH_INTERVAL, MESSAGE_SCHEMA, ORDER_SCHEMA, struct_of
from tillstream.sources.archive import PARTITION_COLUMNS, Archive
from tillstream.sources.replay import Replay, max_batch_bytes
from tillstream.sources.tables import read_table, table_path
from tillstream.sources.topic import FolderTopic, Topic
from tillstream.streaming.archiver import PREVIOUS_WRITER_GROUP_ID, Archiver
from tillstream.streaming.echo import start_echo
from tillstream.streaming.periodic_archiver import PeriodicArchiver
from tillstream.streaming.runner import running, wait_for
from tillstream.workspace import materialize, create_temp_dir


def publish_orders(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish every typed order as a JSON message, and return the messages read back with their parsed fields."""
    topic = topic or FolderTopic(create_temp_dir(spark, "topic"))
    topic.publish(orders.encode(read_table(spark, data_dir, "order_events")))
    return (
        topic.read(spark)
        .withColumn("order", parse_fields(F.col("value"), ORDER_SCHEMA))
        .select("value", "order.*")
    )


def decode_orders(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode each message into a typed order, or report its rejection reason."""
    messages = read_table(spark, data_dir, "order_messages")
    return decode_messages(messages, scratch.new_store(spark), strict).drop(
        "arrival_ts"
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each typed order with its day, hour, amount and whether it is valid for the metrics."""
    return orders.enrich(read_table(spark, data_dir, "order_events"))


def stream_echo(
    spark: SparkSession, data_dir: str, sink: str | None = None
) -> DataFrame:
    """Stream every message unchanged to the Parquet directory `sink`, and return the written rows."""
    sink = sink or create_temp_dir(spark, "echo")
    messages = _backlog_topic(spark, data_dir).stream(spark)
    start_echo(
        messages, f"{sink}/_checkpoint", "parquet", {"path": sink}
    ).awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(sink).drop("arrival_ts")


def archive_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic by arrival hour, and return every archived line with its order ID and event time."""
    archive = scratch.new_archive(spark)
    Archiver(archive).start(
        _backlog_topic(spark, data_dir), interval=None
    ).awaitTermination()
    return _lines_with_ids(archive)


def archive_flush_by_clock(
    spark: SparkSession, data_dir: str, interval: timedelta = FLUSH_INTERVAL
) -> DataFrame:
    """Archive the topic on a processing-time trigger, partitioned by UTC flush hour, until the backlog is drained."""
    archiver = Archiver(scratch.new_archive(spark), folder_by="flush")
    topic = _backlog_topic(spark, data_dir)
    backlog_count = topic.read(spark).count()
    with running(archiver.start(topic, interval)) as query:
        wait_for(query, lambda: archiver.handled() >= backlog_count)
    return _lines_with_ids(archiver.archive)


def archive_flush_log(
    spark: SparkSession, data_dir: str, period: timedelta = FLUSH_INTERVAL
) -> DataFrame:
    """Archive the topic as one file per arrival `period`, and return each flush with its partition and line count."""
    replay = Replay(read_table(spark, data_dir, "order_messages"))
    archiver = PeriodicArchiver(scratch.new_archive(spark), period)
    replay.run(
        lambda: archiver.start(
            FolderTopic(replay.folder), interval=None
        ).awaitTermination()
    )
    archiver.finish()
    return archiver.flushes()


def archive_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = timeline.ARCHIVER_STOP
) -> DataFrame:
    """Stop the archiver at `stop_at`, restart it twice, and return the first-run and final line counts per partition."""
    replay = Replay(read_table(spark, data_dir, "order_messages"), stop_at)
    topic = FolderTopic(replay.folder, max_batch_bytes(spark))
    archive = scratch.new_archive(spark)

    def run_writer() -> None:
        Archiver(archive).start(topic, interval=None).awaitTermination()

    replay.run_to_stop(run_writer)
    first_run_counts = materialize(
        _count_lines_per_folder(archive.lines(), "first_run_lines"), "folder-sizes"
    )
    replay.run(run_writer)
    run_writer()
    return first_run_counts.join(
        _count_lines_per_folder(archive.lines(), "line_count"),
        list(PARTITION_COLUMNS),
        "right",
    ).fillna(0)


def archive_resume_committed(
    spark: SparkSession, data_dir: str, group_id: str = PREVIOUS_WRITER_GROUP_ID
) -> DataFrame:
    """Resume archiving from the previous writer's committed offsets, and count old and new lines per partition."""
    archive = scratch.restore_archive(spark, data_dir)
    offsets = consumers.get_committed_offsets(
        read_table(spark, data_dir, "consumer_offsets"), group_id
    )
    Archiver(archive).start(
        _backlog_topic(spark, data_dir), interval=None, take_over=offsets
    ).awaitTermination()
    old_counts = _count_lines_per_folder(
        read_table(spark, data_dir, "archive_lines"), "old_lines"
    )
    line_counts = old_counts.join(
        _count_lines_per_folder(archive.lines(), "lines"),
        list(PARTITION_COLUMNS),
        "right",
    ).fillna(0)
    return line_counts.select(
        *PARTITION_COLUMNS,
        "old_lines",
        (F.col("lines") - F.col("old_lines")).alias("new_lines"),
    )


def consumer_lag(
    spark: SparkSession, data_dir: str, group_id: str = PREVIOUS_WRITER_GROUP_ID
) -> DataFrame:
    """Return the consumer lag per topic partition, and the number of messages that expired before being consumed."""
    offsets = consumers.get_committed_offsets(
        read_table(spark, data_dir, "consumer_offsets"), group_id
    )
    return consumers.compute_lag(read_table(spark, data_dir, "order_messages"), offsets)


def _backlog_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, "order_messages"), max_batch_bytes(spark))


def _lines_with_ids(archive: Archive) -> DataFrame:
    fields = parse_fields(
        F.col("value"), struct_of(order_id="string", event_time="string")
    )
    return (
        archive.lines()
        .withColumn("fields", fields)
        .select(*PARTITION_COLUMNS, F.col("value").alias("line"), "fields.*")
    )


def _count_lines_per_folder(lines: DataFrame, name: str) -> DataFrame:
    return lines.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias(name))
