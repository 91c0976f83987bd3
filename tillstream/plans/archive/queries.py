"""Audit and maintenance queries for the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json_text import starts_with_object, parse_fields
from tillstream.jobs import archive_repair, archive_upkeep
from tillstream.operators import archive_audit, consumers
from tillstream.plans import scratch
from tillstream.schema import struct_of
from tillstream.sources.tables import read_table
from tillstream.streaming.archiver import PREVIOUS_WRITER_GROUP_ID


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, lines and bytes per archive partition."""
    return archive_audit.folder_inventory(read_table(spark, data_dir, "archive_lines"))


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived lines per date that the views accept, and those they reject by reason."""
    return archive_audit.count_line_outcomes(
        read_table(spark, data_dir, "archive_lines")
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive's small files and return the counts per partition before and after."""
    return archive_upkeep.compact(
        read_table(spark, data_dir, "archive_lines"), scratch.new_archive(spark)
    )


def archive_to_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive's gzip files to a typed table partitioned by event day, and return that table."""
    store = scratch.new_store(spark)
    archive_upkeep.write_order_table(scratch.restore_archive(spark, data_dir), store)
    return archive_upkeep.read_order_table(store)


def archive_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event day to the archive partitions that contain its orders."""
    return archive_audit.build_day_index(read_table(spark, data_dir, "archive_lines"))


def archive_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in archived messages, including when each first appeared."""
    return archive_audit.schema_profile(read_table(spark, data_dir, "archive_lines"))


def replayed_flushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose lines were all written again, e.g. after a crash between write and commit."""
    return archive_audit.find_replayed_files(
        read_table(spark, data_dir, "archive_lines")
    )


def archive_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in the topic that were not archived as many times as they were published."""
    messages = read_table(spark, data_dir, "order_messages")
    lines = read_table(spark, data_dir, "archive_lines")
    return archive_audit.reconcile(messages, lines)


def repair_archive(
    spark: SparkSession, data_dir: str, group_id: str = PREVIOUS_WRITER_GROUP_ID
) -> DataFrame:
    """Backfill committed messages missing from the archive, and return each with its new line and order ID."""
    offsets = consumers.get_committed_offsets(
        read_table(spark, data_dir, "consumer_offsets"), group_id
    )
    archive = scratch.restore_archive(spark, data_dir)
    messages = read_table(spark, data_dir, "order_messages")
    restored = archive_repair.repair(archive, messages, offsets)
    line = F.col("line")
    order_id = F.when(
        starts_with_object(line),
        parse_fields(line, struct_of(order_id="string"))["order_id"],
    )
    return restored.withColumnRenamed("value", "line").withColumn("order_id", order_id)
