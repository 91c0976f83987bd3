"""Restore committed messages that are missing from the archive by replaying them from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import to_single_line
from tillstream.operators.consumers import PartitionOffsets, is_unread
from tillstream.operators.frames import union_all
from tillstream.operators.json_values import with_fingerprint
from tillstream.operators.ordered import with_row_number
from tillstream.operators.skew import lookup
from tillstream.sources.archive import PARTITION_COLUMNS, Archive, partition_values_at
from tillstream.workspace import ScratchSpace

MESSAGE_POSITION_COLUMNS = ("topic_partition", "topic_offset")


class RepairError(RuntimeError):
    """Raised when committed messages are still missing from the archive after a repair."""


def repair(
    archive: Archive, messages_df: DataFrame, committed_offsets: PartitionOffsets
) -> DataFrame:
    """Append missing JSON messages before `committed_offsets` to their arrival-time archive partitions.

    Archive lines carry no offsets, so lines and messages are reconciled by count per JSON value, with archived
    lines matched to that value's earliest messages. Existing files and surplus lines are preserved, and the repair
    is idempotent. Returns each restored `value` with its topic partition, offset and archive partition.
    """
    with ScratchSpace(archive.spark) as scratch:
        expected_df = scratch.keep(
            with_fingerprint(messages_df.filter(~is_unread(committed_offsets))), "owed"
        )
        missing_fingerprints_df = scratch.keep(
            _find_missing_fingerprints(expected_df, archive), "shortfalls"
        )
        candidates_df = lookup(
            expected_df,
            missing_fingerprints_df,
            ["fingerprint"],
            MESSAGE_POSITION_COLUMNS,
            payload=F.octet_length("fingerprint"),
        )
        ranked_df = with_row_number(
            candidates_df,
            ["fingerprint"],
            [F.col(name) for name in ("arrival_ts", *MESSAGE_POSITION_COLUMNS)],
        )
        missing_df = ranked_df.filter(
            F.col("position") > F.col("archived")
        ).withColumns(partition_values_at(F.col("arrival_ts")))
        restored_df = scratch.result(
            missing_df.select(
                *MESSAGE_POSITION_COLUMNS,
                *PARTITION_COLUMNS,
                to_single_line(F.col("value")).alias("value"),
            ),
            "restored",
        )
        if not restored_df.isEmpty():
            archive.add(restored_df)
            if missing_count := _find_missing_fingerprints(
                expected_df, archive
            ).count():
                raise RepairError(
                    f"{archive.path} still has too few copies of {missing_count} values"
                )
    return restored_df


def _find_missing_fingerprints(expected_df: DataFrame, archive: Archive) -> DataFrame:
    """Return the fingerprints with fewer archived copies than expected, along with their archived counts."""
    archived_df = with_fingerprint(archive.lines().select("value")).select(
        "fingerprint", F.lit(True).alias("is_line")
    )
    by_fingerprint = union_all(
        [archived_df, expected_df.select("fingerprint")]
    ).groupBy("fingerprint")
    counts_df = by_fingerprint.agg(
        F.count("is_line").alias("archived"),
        F.count_if(F.col("is_line").isNull()).alias("owed"),
    )
    return counts_df.filter(F.col("owed") > F.col("archived")).drop("owed")
