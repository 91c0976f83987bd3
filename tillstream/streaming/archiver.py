"""Archive writer that stores each valid JSON message as exactly one line of the raw archive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import json_text
from tillstream.functions.clock import timestamp_lit, to_utc
from tillstream.operators.consumers import PartitionOffsets
from tillstream.schema import FLUSH_INTERVAL, MESSAGE_SCHEMA
from tillstream.sources.archive import Archive, partition_values_at
from tillstream.sources.store import Commit, Store
from tillstream.sources.topic import Topic
from tillstream.streaming.runner import start_transactional_stream
from tillstream.workspace import cached

QUARANTINE_TABLE = "quarantine"
# The consumer group under which the previous archive writer committed its offsets.
PREVIOUS_WRITER_GROUP_ID = "raw-writer-v1"


class Archiver:
    """Writes a topic to an archive, storing its checkpoint and quarantine table in `<root>/writer`.

    A flush stages its files, commits the staging name together with the quarantined messages and the new
    offsets, and only then moves the files into the archive. After any failure, the retry either starts over or
    completes the move. The archive therefore holds only complete files, readable without a transaction log.

    `folder_by` selects the timestamp for the `dt` and `hour` partitions: each message's arrival time, which
    gives the same partitions when processing a backlog, or the flush time returned by `clock`.
    """

    def __init__(
        self,
        archive: Archive,
        folder_by: Literal["arrival", "flush"] = "arrival",
        clock: Callable[[], datetime] = to_utc,
    ):
        self.archive = archive
        self.folder_by = folder_by
        self.clock = clock
        self.store = Store(archive.spark, f"{archive.root}/writer")

    def start(
        self,
        topic: Topic,
        interval: timedelta | None = FLUSH_INTERVAL,
        take_over: PartitionOffsets | None = None,
    ) -> StreamingQuery:
        """Start a query that flushes every `interval`. If None, archive the available messages and stop.

        The first run reads from the earliest offsets, or from another writer's offsets given in `take_over`.
        Later runs resume from the checkpoint.
        """
        with self.store.commit() as commit:
            starting_offsets = commit.notes.setdefault(
                "first_positions", _serialize_offsets(take_over or {})
            )
            commit.notes.setdefault("positions", starting_offsets)
        messages = topic.stream(
            self.archive.spark, positions=_deserialize_offsets(starting_offsets)
        )
        return start_transactional_stream(
            messages, self.store, self._flush, interval, after_commit=self._admit
        )

    def positions(self) -> dict[int, int]:
        """Return the highest processed offset plus one for each partition."""
        return _deserialize_offsets(self.store.snapshot().notes.get("positions", {}))

    def handled(self) -> int:
        """Return the number of messages archived or quarantined."""
        return self.store.snapshot().notes.get("handled", 0)

    def quarantine(self) -> DataFrame:
        """Return the messages quarantined as invalid JSON."""
        return self.store.read(QUARANTINE_TABLE, MESSAGE_SCHEMA)

    def _flush(self, messages: DataFrame, commit: Commit) -> None:
        with cached(
            messages.withColumn("is_json", json_text.is_json(F.col("value")))
        ) as validated:
            agg_exprs = [F.max("topic_offset") + 1, F.count("*"), F.bool_and("is_json")]
            partition_stats = (
                validated.groupBy("topic_partition").agg(*agg_exprs).collect()
            )
            lines = validated.filter("is_json").withColumn(
                "value", json_text.to_single_line(F.col("value"))
            )
            commit.notes["staged"] = self._stage(lines)
            if not all(all_json for *_, all_json in partition_stats):
                commit.append(
                    QUARANTINE_TABLE,
                    validated.filter("not is_json").select(*MESSAGE_SCHEMA.names),
                )
        offsets = _deserialize_offsets(commit.notes["positions"])
        end_offsets = {
            partition: max(end, offsets.get(partition, end))
            for partition, end, *_ in partition_stats
        }
        commit.notes["positions"] = _serialize_offsets({**offsets, **end_offsets})
        commit.notes["handled"] = commit.notes.get("handled", 0) + sum(
            count for _, _, count, _ in partition_stats
        )

    def _stage(self, lines: DataFrame) -> str:
        partition_ts = (
            F.col("arrival_ts")
            if self.folder_by == "arrival"
            else timestamp_lit(self.clock())
        )
        return self.archive.stage(lines.withColumns(partition_values_at(partition_ts)))

    def _admit(self) -> None:
        self.archive.admit(self.store.snapshot().notes["staged"])


def _serialize_offsets(offsets: PartitionOffsets) -> dict[str, int]:
    return {str(partition): offset for partition, offset in offsets.items()}


def _deserialize_offsets(serialized: dict[str, int]) -> dict[int, int]:
    return {int(partition): offset for partition, offset in serialized.items()}
