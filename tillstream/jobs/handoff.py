"""Exact totals across the batch and speed layers: the batch run records a cutoff and the speed layer starts there.

The cutoff uses arrival time, because an event-time cutoff would drop late-arriving orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.functions.clock import timestamp_lit, to_utc
from tillstream.operators import counters, layers, views
from tillstream.sources.view_store import ViewStore
from tillstream.workspace import cached


def run_batch_until(orders_df: DataFrame, store: ViewStore, cutoff: datetime) -> None:
    """Upsert the views from valid orders that arrived before `cutoff`, and record the cutoff in the same commit."""
    batch_orders_df = orders_df.filter(F.col("arrival_ts") < timestamp_lit(cutoff))
    with store.commit() as commit, cached(
        views.aggregate_all(batch_orders_df)
    ) as totals_df:
        if "cutoff" in commit.notes and to_utc(cutoff) < datetime.fromisoformat(
            commit.notes["cutoff"]
        ):
            raise ValueError(f"the views already reach to {commit.notes['cutoff']}")
        commit.notes["cutoff"] = to_utc(cutoff).isoformat()
        store.add_run(commit, views.split(totals_df))


def metrics_after_handoff(orders_df: DataFrame, store: ViewStore) -> DataFrame:
    """Return per-key totals of the stored views plus the valid orders that arrived at or after their cutoff."""
    snapshot = store.snapshot()
    if "cutoff" in snapshot.notes:
        orders_df = orders_df.filter(
            F.col("arrival_ts")
            >= timestamp_lit(datetime.fromisoformat(snapshot.notes["cutoff"]))
        )
    batch_metrics_df = views.to_metric_values(
        views.current(store.exact_versions(snapshot))
    )
    return cast_amounts_to_long(
        layers.add(batch_metrics_df, counters.increments(orders_df))
    )
