"""Facade for the end-to-end pipeline, which consumes an order topic and serves three metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import to_utc
from tillstream.jobs import view_runs
from tillstream.operators.serving import DailyMetrics, Days
from tillstream.schema import COUNTER_TTL, FLUSH_INTERVAL, REFRESH_INTERVAL
from tillstream.sources.archive import Archive
from tillstream.sources.counter_store import CounterStore
from tillstream.sources.store import Store
from tillstream.sources.topic import Topic
from tillstream.sources.view_store import ViewStore
from tillstream.streaming.archiver import Archiver
from tillstream.streaming.dashboard import start_dashboard
from tillstream.streaming.runner import running
from tillstream.streaming.speed import start_counters


class OrderAnalytics:
    """Manages the archive, batch views, live counters and dashboard table under one `root` directory.

    The archiver and the counter job consume the topic as separate streams with independent checkpoints, so
    either can fail or lag without blocking the other.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        root: str,
        lifetime: timedelta = COUNTER_TTL,
        forget_expired: bool = False,
    ):
        self.topic = topic
        self.lifetime = lifetime
        self.forget_expired = forget_expired
        self.archive = Archive(spark, f"{root}/archive")
        self.views = ViewStore(spark, f"{root}/views")
        self.counters = CounterStore(spark, f"{root}/counters")
        self.board = Store(spark, f"{root}/dashboard")

    @contextmanager
    def ingesting(
        self,
        flush_interval: timedelta | None = FLUSH_INTERVAL,
        count_interval: timedelta | None = REFRESH_INTERVAL,
    ) -> Iterator[list[StreamingQuery]]:
        """Run the archive and counter queries for the duration of the `with` block."""
        with ExitStack() as stack:
            archive_query = stack.enter_context(
                running(Archiver(self.archive).start(self.topic, flush_interval))
            )
            counter_query = start_counters(
                self.topic,
                self.counters,
                self.lifetime,
                count_interval,
                forget_expired=self.forget_expired,
            )
            yield [archive_query, stack.enter_context(running(counter_query))]

    def catch_up(self) -> None:
        """Archive and aggregate all messages currently available in the topic."""
        with self.ingesting(None, None) as queries:
            for query in queries:
                query.awaitTermination()

    def recompute(self) -> dict[str, int]:
        """Rebuild the views from the archive, and return each view's row count."""
        _, row_counts = view_runs.recompute(self.archive, self.views)
        return row_counts

    def start_dashboard(
        self,
        interval: timedelta = REFRESH_INTERVAL,
        clock: Callable[[], datetime] = to_utc,
        keep_history: bool = False,
    ) -> StreamingQuery:
        """Start a query that refreshes today's metrics in `board` every `interval`."""
        return start_dashboard(
            self.views, self.counters, self.board, interval, clock, keep_history
        )

    def metrics(self, days: Days = None, now: datetime | None = None) -> DailyMetrics:
        """Return the metrics for `days` from committed data. Defaults to today, as of the current time."""
        return DailyMetrics.for_days(
            self.views.versions(), self.counters.log(), days, now
        )
