"""Deterministic archive writer whose output depends only on message arrival times, not on processing time."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    floor_div,
    to_micros,
    period_number,
    period_start,
    add_duration,
)
from tillstream.operators.frames import empty
from tillstream.schema import FLUSH_INTERVAL, MESSAGE_SCHEMA
from tillstream.sources.archive import (
    FILE_SCHEMA,
    PARTITION_COLUMNS,
    Archive,
    partition_values_at,
)
from tillstream.sources.store import Commit
from tillstream.streaming.archiver import Archiver
from tillstream.streaming.runner import arrival_high_watermark
from tillstream.workspace import cached, get_parallelism

BUFFER_TABLE = "buffer"


class PeriodicArchiver(Archiver):
    """Flushes at every multiple of `period`, writing one file to the hour partition of the flush time.

    The arrival-time high watermark triggers flushes. Messages are buffered in the writer's store until due, and
    a message that misses its flush goes into the next one. A single task writes each file, so higher-volume
    topics need a shorter period. `Archiver` has no such limit.
    """

    def __init__(self, archive: Archive, period: timedelta = FLUSH_INTERVAL):
        super().__init__(archive)
        self.period = period
        self._flushes_per_hour = ceil(timedelta(hours=1) / period)
        self.store.pin(period=to_micros(period))

    def finish(self) -> None:
        """Flush all buffered messages. The stream must already have stopped."""
        with self.store.commit() as commit:
            self._flush(empty(self.archive.spark, MESSAGE_SCHEMA), commit, is_last=True)
        self._admit()

    def flushes(self) -> DataFrame:
        """Return each file's `flush_at`, partition and `line_count`. Assumes the archive has had no other writer."""
        files = (
            self.archive.lines()
            .groupBy(*FILE_SCHEMA.names)
            .agg(F.count("*").alias("line_count"))
        )
        hour_start = F.unix_micros(
            F.format_string("%sT%s:00:00Z", *PARTITION_COLUMNS).cast("timestamp")
        )
        first_flush_index = -floor_div(-hour_start, to_micros(self.period))
        task_id = F.regexp_extract("file_name", r"^part-(\d+)", 1).cast("long")
        flush_index = first_flush_index + F.pmod(
            task_id - first_flush_index, F.lit(self._flushes_per_hour)
        )
        return files.select(
            F.timestamp_micros(flush_index * to_micros(self.period)).alias("flush_at"),
            *PARTITION_COLUMNS,
            "line_count",
        )

    def _flush(
        self, messages: DataFrame, commit: Commit, is_last: bool = False
    ) -> None:
        if "staged" in commit.notes:
            # Complete any pending move: no micro-batch is replayed if `finish` fails while moving its staged file.
            self._admit()
        seen_at = F.greatest("arrival_ts", arrival_high_watermark(commit.notes))
        pending = messages.select(*MESSAGE_SCHEMA.names).union(
            commit.before.read(BUFFER_TABLE, MESSAGE_SCHEMA)
        )
        with cached(
            pending.withColumn(
                "flush_at",
                add_duration(period_start(seen_at, self.period), self.period),
            )
        ) as scheduled:
            high_watermark = F.greatest(
                F.max("flush_at" if is_last else "arrival_ts"),
                arrival_high_watermark(commit.notes),
            )
            (commit.notes["clock"],) = scheduled.agg(
                F.unix_micros(high_watermark)
            ).first()
            is_due = F.col("flush_at") <= arrival_high_watermark(commit.notes)
            super()._flush(scheduled.filter(is_due), commit)
            commit.replace(BUFFER_TABLE, scheduled.filter(~is_due).drop("flush_at"))

    def _stage(self, lines: DataFrame) -> str:
        """Assign flushes to tasks round-robin so that each flush within an hour is staged as a separate file."""
        num_tasks = self._flushes_per_hour * ceil(
            get_parallelism(self.archive.spark) / self._flushes_per_hour
        )
        task_id = F.pmod(
            period_number(F.col("flush_at"), self.period), F.lit(num_tasks)
        ).cast("int")
        return self.archive.stage_by_task(
            lines.repartitionById(num_tasks, task_id).withColumns(
                partition_values_at(F.col("flush_at"))
            )
        )
