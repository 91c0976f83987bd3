"""Hourly totals that are published once and never restated. Late orders go to a separate table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.amounts import EXACT_DECIMAL_TYPE, cast_amounts_to_long
from tillstream.functions.clock import HOUR, to_micros, period_start, add_duration
from tillstream.operators import orders
from tillstream.operators.frames import sum_or_zero, union_all
from tillstream.schema import ORDER_EVENT_SCHEMA, struct_of
from tillstream.sources.store import Commit, Store
from tillstream.streaming.runner import (
    arrival_high_watermark,
    start_transactional_stream,
)
from tillstream.workspace import cached, run_concurrently

GRACE_PERIOD = timedelta(hours=2)
CLOSED_TABLE = "closed_hours"
OPEN_TABLE = "open_hours"
LATE_TABLE = "late_orders"

_HOUR_KEY = ("hour_start", "closes_at")
_HOUR_TOTALS_SCHEMA = struct_of(
    hour_start="timestamp",
    closes_at="timestamp",
    orders="long",
    revenue=EXACT_DECIMAL_TYPE,
)
_LATE_AMOUNTS_SCHEMA = struct_of(
    hour_start="timestamp", closes_at="timestamp", amount=EXACT_DECIMAL_TYPE
)


def start_closing_hours(
    events: DataFrame,
    store: Store,
    grace: timedelta = GRACE_PERIOD,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each UTC hour's totals to `closed_hours` once `grace` has elapsed, and late orders to `late_orders`.

    Hours are closed by the arrival-time high watermark. An event-time watermark would let one till with a
    skewed clock close every hour, and would drop late orders instead of retaining them.
    """
    store.pin(grace_micros=to_micros(grace))
    hour_start = period_start(F.col("instant"), HOUR)
    hour_columns = {
        "hour_start": hour_start,
        "closes_at": add_duration(hour_start, HOUR + grace),
    }
    return start_transactional_stream(
        orders.with_instant(events).withColumns(hour_columns),
        store,
        _finalize_hours,
        interval,
    )


def read_closed_hours(store: Store) -> DataFrame:
    """Return each closed hour's published totals, along with its late order count and late revenue."""
    snapshot = store.snapshot()
    late_orders = snapshot.read(LATE_TABLE, _LATE_AMOUNTS_SCHEMA).filter(
        F.col("closes_at") <= arrival_high_watermark(snapshot.notes)
    )
    combined = union_all(
        [
            snapshot.read(CLOSED_TABLE, _HOUR_TOTALS_SCHEMA),
            late_orders.select(
                "hour_start",
                F.lit(1).alias("late_orders"),
                F.col("amount").alias("late_revenue"),
            ),
        ]
    )
    measures = ("orders", "revenue", "late_orders", "late_revenue")
    return cast_amounts_to_long(
        combined.groupBy("hour_start").agg(
            *[sum_or_zero(name).alias(name) for name in measures]
        )
    )


def _finalize_hours(batch: DataFrame, commit: Commit) -> None:
    # An order processed after the high watermark has closed its hour is late, regardless of its own arrival time.
    seen_at = F.greatest("arrival_ts", arrival_high_watermark(commit.notes))
    is_late = F.when(F.col("amount").isNotNull(), seen_at >= F.col("closes_at"))
    late_orders = batch.filter(is_late).select(
        *ORDER_EVENT_SCHEMA.names, *_LATE_AMOUNTS_SCHEMA.names
    )
    # Rows excluded from the totals are grouped under a null key because they still advance the high watermark.
    increments = batch.select(
        *[F.when(~is_late, F.col(name)).alias(name) for name in _HOUR_KEY],
        F.lit(1).alias("orders"),
        F.when(~is_late, F.col("amount")).alias("revenue"),
        seen_at.alias("seen_at"),
    )
    totals = (
        union_all([commit.before.read(OPEN_TABLE, _HOUR_TOTALS_SCHEMA), increments])
        .groupBy(*_HOUR_KEY)
        .agg(
            F.sum("orders").alias("orders"),
            F.try_sum("revenue").alias("revenue"),
            F.max("seen_at").alias("seen_at"),
        )
    )
    with cached(totals) as hourly_totals:
        _, (high_watermark,) = run_concurrently(
            batch.sparkSession,
            lambda: commit.append(LATE_TABLE, late_orders),
            lambda: hourly_totals.agg(F.unix_micros(F.max("seen_at"))).first(),
        )
        if high_watermark is None:
            return
        commit.notes["clock"] = high_watermark
        is_closed = F.col("closes_at") <= arrival_high_watermark(commit.notes)
        run_concurrently(
            batch.sparkSession,
            lambda: commit.append(
                CLOSED_TABLE,
                hourly_totals.filter(is_closed).drop("seen_at").hint("rebalance"),
            ),
            lambda: commit.replace(
                OPEN_TABLE,
                hourly_totals.filter(~is_closed).drop("seen_at").hint("rebalance"),
            ),
        )
