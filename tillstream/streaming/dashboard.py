"""Periodic refresh of the dashboard table, running concurrently with the other jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import timestamp_lit, to_utc
from tillstream.operators.serving import DailyMetrics
from tillstream.schema import REFRESH_INTERVAL
from tillstream.sources.counter_store import CounterStore
from tillstream.sources.store import Commit, Store
from tillstream.sources.view_store import ViewStore
from tillstream.streaming.runner import start_transactional_stream

SERIES_TABLE = "series"


def start_dashboard(
    view_store: ViewStore,
    counter_store: CounterStore,
    dashboard_store: Store,
    interval: timedelta = REFRESH_INTERVAL,
    clock: Callable[[], datetime] = to_utc,
    keep_history: bool = False,
) -> StreamingQuery:
    """Publish today's three series to the `series` table of `dashboard_store` every `interval`.

    Each refresh reads the last committed batch run and micro-batch, so it never blocks on a writer or sees
    a partial write. The table holds only the latest refresh unless `keep_history` is set.
    """

    def refresh(_tick: DataFrame, commit: Commit) -> None:
        refresh_columns = [
            F.lit(commit.notes["batch_id"] + 1).cast("long").alias("refresh"),
            timestamp_lit(to_utc()).alias("refreshed_at"),
        ]
        commit.notes["sources"] = _snapshot_versions(view_store, counter_store)
        series = DailyMetrics.for_days(
            view_store.versions(), counter_store.log(), now=clock()
        ).series()
        (commit.append if keep_history else commit.replace)(
            SERIES_TABLE, series.select(*refresh_columns, "*")
        )

    ticks = (
        dashboard_store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_transactional_stream(ticks, dashboard_store, refresh, interval)


def is_up_to_date(
    view_store: ViewStore, counter_store: CounterStore, dashboard_store: Store
) -> bool:
    """Return whether the last refresh used the current snapshots of both source stores."""
    return dashboard_store.snapshot().notes.get("sources") == _snapshot_versions(
        view_store, counter_store
    )


def _snapshot_versions(*stores: Store) -> list[int]:
    return [store.snapshot().number for store in stores]
