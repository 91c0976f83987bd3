"""Storage for live counters: a changelog to which each micro-batch appends its updated counters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillstream.functions.clock import to_utc
from tillstream.operators import counters
from tillstream.schema import COUNTER_SCHEMA
from tillstream.sources.store import Store

COUNTER_TABLE = "counters"


class CounterStore(Store):
    """Counter log with an atomic commit per micro-batch, partitioned by day to allow partition pruning."""

    def log(self) -> DataFrame:
        """Read all published counter states. Use `operators.counters` to select the current or live ones."""
        return self.read(COUNTER_TABLE, COUNTER_SCHEMA)

    def import_log(self, counter_log: DataFrame) -> None:
        """Append counter states from an external log."""
        with self.commit() as commit:
            commit.append(
                COUNTER_TABLE, counter_log.to(COUNTER_SCHEMA), partition_by=["day"]
            )

    def compact(self, now: datetime | None = None) -> None:
        """Compact the log to the counters that are live at `now`. Queries as of `now` or later are unaffected."""
        with self.commit() as commit:
            live_counters = counters.live(
                commit.before.read(COUNTER_TABLE, COUNTER_SCHEMA), to_utc(now)
            )
            commit.replace(COUNTER_TABLE, live_counters, partition_by=["day"])
