"""Maintenance jobs that write read-optimized copies of the raw archive. The source is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.operators import archive_audit, orders
from tillstream.schema import ORDER_FIELDS
from tillstream.sources.archive import PARTITION_COLUMNS, LINES_PER_FILE, Archive
from tillstream.sources.files import FileSystem
from tillstream.sources.store import REJECTS_TABLE, Store
from tillstream.workspace import materialize

DECODED_TABLE = "lines"
ORDER_COLUMNS = (*ORDER_FIELDS, "day", "hour", "amount", "archive_dt", "archive_hour")


class CompactionError(RuntimeError):
    """Raised when the compacted line counts do not match the source. The compacted files are not published."""


def compact(
    lines_df: DataFrame, target: Archive, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Compact `lines_df` into the empty archive `target`, with one file per `lines_per_file` lines in each partition.

    The staged files are read back to validate their line counts before publishing. Returns, per partition, the
    file counts before and after compaction and the line and byte counts of the new files.
    """
    if FileSystem(target.spark, target.root).names(target.path):
        raise FileExistsError(f"{target.path} is not empty")
    staging_name = target.stage(lines_df, lines_per_file)
    before_df = lines_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count_distinct("file_name").alias("files_before"),
        F.count("*").alias("lines_before"),
    )
    after_df = archive_audit.folder_inventory(target.staged(staging_name).lines())
    report_df = materialize(
        after_df.join(before_df, list(PARTITION_COLUMNS), "full"), "compaction"
    )
    mismatch = report_df.filter(
        ~F.col("line_count").eqNullSafe(F.col("lines_before"))
    ).first()
    if mismatch:
        partition = f"dt={mismatch.dt}/hour={mismatch.hour}"
        raise CompactionError(
            f"{partition} had {mismatch.lines_before} lines and has {mismatch.line_count}"
        )
    target.admit(staging_name)
    return report_df.select(
        *PARTITION_COLUMNS,
        "files_before",
        F.col("file_count").alias("files_after"),
        "line_count",
        (F.col("byte_count") - F.col("line_count")).alias("byte_count"),
    )


def write_order_table(archive: Archive, store: Store) -> None:
    """Decode the archive into a typed table partitioned by event day, and a rejects table.

    The archive is parsed once, without caching: rejected lines have a null `day`, so the same write puts
    them in the null partition, which is read back to build the rejects table.
    """
    lines_df = archive.lines().withColumnsRenamed(
        {"dt": "archive_dt", "hour": "archive_hour"}
    )
    reject_struct = F.when(
        F.col("reject_reason").isNotNull(),
        F.struct("file_name", "value", "reject_reason"),
    )
    with store.commit() as commit:
        decoded_df = cast_amounts_to_long(orders.decode_for_metrics(lines_df)).select(
            *ORDER_COLUMNS, reject_struct.alias("reject")
        )
        commit.replace(DECODED_TABLE, decoded_df, partition_by=["day"])
        rejected_df = commit.added(DECODED_TABLE).filter(F.col("day").isNull())
        commit.replace(
            REJECTS_TABLE, rejected_df.select("archive_dt", "archive_hour", "reject.*")
        )


def read_order_table(store: Store) -> DataFrame:
    """Read the typed orders written by `write_order_table`. Filtering on `day` prunes partitions."""
    return (
        store.read(DECODED_TABLE)
        .filter(F.col("day").isNotNull())
        .select(*ORDER_COLUMNS)
    )
