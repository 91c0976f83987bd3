"""Committed offsets and lag for the topic's consumer groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import get_latest_records, literal_array

# Maps each topic partition to its first unread offset.
PartitionOffsets = Mapping[int, int]


def get_committed_offsets(offsets: DataFrame, group_id: str) -> dict[int, int]:
    """Return a consumer group's latest committed offset per partition, even if that commit was a rewind."""
    commits = offsets.filter(F.col("group_id") == group_id)
    latest_commits = get_latest_records(
        commits, ["topic_partition"], ["committed_at", "next_offset"]
    )
    return dict(latest_commits.select("topic_partition", "next_offset").collect())


def is_unread(committed_offsets: PartitionOffsets) -> Column:
    """Check whether a message is at or past its partition's committed offset. True if the partition has no commit."""
    offset = _committed_offset(committed_offsets)
    return offset.isNull() | (F.col("topic_offset") >= offset)


def compute_lag(messages: DataFrame, committed_offsets: PartitionOffsets) -> DataFrame:
    """Compute the unread message count and earliest unread arrival time per topic partition.

    `lost_offsets` counts the offsets between the committed offset and the oldest retained message, which expired
    before they were read. A partition with a committed offset but no retained messages also gets a row, with
    null `end_offset` and `lost_offsets` because neither can be determined.
    """
    unread = is_unread(committed_offsets)
    partition_stats = messages.groupBy("topic_partition").agg(
        (F.max("topic_offset") + 1).alias("end_offset"),
        F.count_if(unread).alias("waiting_messages"),
        F.min(F.when(unread, F.col("arrival_ts"))).alias("waiting_since"),
        F.greatest(
            F.min("topic_offset") - _committed_offset(committed_offsets), F.lit(0)
        ).alias("lost_offsets"),
    )
    committed_partitions = messages.sparkSession.range(1).select(
        F.explode(literal_array(committed_offsets, "long")).alias("topic_partition")
    )
    joined = committed_partitions.withColumn(
        "next_offset", _committed_offset(committed_offsets)
    ).join(partition_stats, "topic_partition", "full")
    return joined.fillna({"waiting_messages": 0})


def _committed_offset(committed_offsets: PartitionOffsets) -> Column:
    offset_map = F.create_map(
        *[F.lit(number) for entry in committed_offsets.items() for number in entry]
    )
    return F.try_element_at(
        offset_map.cast("map<bigint,bigint>"), F.col("topic_partition")
    )
