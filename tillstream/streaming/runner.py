"""Helpers for writing a stream to a store with atomic, exactly-once micro-batch commits."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.operators.frames import get_latest_records
from tillstream.sources.store import Commit, Store
from tillstream.workspace import with_session_conf

BEFORE_FIRST_BATCH = -1
COMPACT_AFTER = 12

# Aggregation state grows over time, so keep it off-heap in RocksDB unless the session is configured otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.05


def build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: timedelta | None
) -> DataStreamWriter:
    """Return a writer that triggers every `interval`. If None, it processes the available data and stops."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query on exit: after the in-flight micro-batch completes, or immediately if the block raises."""

    def get_last_progress_ts() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    try:
        yield query
        previous_progress_ts = get_last_progress_ts()
        wait_for(
            query,
            lambda: not query.status["isTriggerActive"]
            or get_last_progress_ts() != previous_progress_ts,
        )
    finally:
        query.stop()


def wait_for(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Block until `condition` is true or the query terminates. Raise the query's exception if it failed."""
    while not condition() and query.isActive:
        time.sleep(_POLL_SECONDS)
    if error := query.exception():
        raise error


def arrival_high_watermark(notes: Mapping[str, Any]) -> Column:
    """Return the latest processed arrival time from the `clock` commit metadata, or null if there is none yet."""
    return F.timestamp_micros(F.lit(notes.get("clock")).cast("long"))


def start_transactional_stream(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], None],
    interval: timedelta | None,
    output_mode: str = "append",
    after_commit: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch within a single commit to `store`.

    The commit records the batch id to make writes idempotent. If the job fails after committing but before
    Spark updates its checkpoint, the replayed micro-batch is detected and skipped. The checkpoint is kept
    inside the store, so the two are backed up, moved and deleted together.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with store.commit() as commit:
            last_batch_id = commit.notes.get("batch_id", BEFORE_FIRST_BATCH)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"{store.root} is at micro-batch {last_batch_id}, but its checkpoint at {batch_id}"
                )
            if batch_id == last_batch_id:
                # Spark persists aggregation state only once the batch's output has been consumed.
                batch.write.format("noop").mode("append").save()
            else:
                commit.notes["batch_id"] = batch_id
                write_batch(batch, commit)
        after_commit()

    if output_mode != "append":
        conf = stream.sparkSession.conf
        stream = with_session_conf(
            stream,
            {key: conf.get(key, default) for key, default in STATE_SETTINGS.items()},
        )
    return (
        build_stream_writer(stream, f"{store.root}/_checkpoint", interval)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


@dataclass(frozen=True)
class KeyedLog:
    """A changelog table to which each micro-batch appends its updated rows. The latest row per key is current.

    Superseded rows are removed when the store compacts recent directories, which leaves older data untouched.
    """

    table: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()

    def start(
        self, aggregation: DataFrame, store: Store, interval: timedelta | None
    ) -> StreamingQuery:
        """Publish the rows of a streaming aggregation whenever they change."""
        return start_transactional_stream(
            aggregation,
            store,
            lambda updates, commit: self.publish(commit, updates),
            interval,
            "update",
        )

    def publish(
        self, commit: Commit, updates: DataFrame, keep: Column | None = None
    ) -> None:
        """Append `updates`. If `keep` is given, periodically compact the whole log to the current rows matching it."""
        if (
            keep is not None
            and (num_dirs := len(commit.before.folders(self.table))) >= COMPACT_AFTER
        ):
            commit.merge(
                self.table,
                num_dirs,
                self.partition_by,
                lambda changelog: self.newest(changelog).filter(keep),
            )
        batch_id = commit.notes.get("batch_id", BEFORE_FIRST_BATCH)
        versioned = updates.withColumns(
            {
                "batch_id": F.lit(batch_id).cast("long"),
                "written_at": F.current_timestamp(),
            }
        )
        commit.append(self.table, versioned, self.partition_by, self.newest)

    def current(self, store: Store) -> DataFrame:
        """Read the current row for each key, without the changelog metadata columns."""
        return self.newest(store.read(self.table)).drop("batch_id", "written_at")

    def newest(self, changelog: DataFrame) -> DataFrame:
        """Return the latest row for each key in `changelog`."""
        return get_latest_records(changelog, self.key, ["batch_id"])
