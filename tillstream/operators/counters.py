"""Compute live counters from orders and read their state from the published changelog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.amounts import EXACT_DECIMAL_TYPE, cast_amounts_to_long
from tillstream.functions.clock import (
    SECOND,
    timestamp_lit,
    floor_div,
    to_micros,
    micros_between,
    add_duration,
)
from tillstream.operators import expiry, views
from tillstream.operators.frames import get_latest_records
from tillstream.schema import (
    COUNTER_KEY,
    COUNTER_TTL,
    METRICS,
    ORDERS,
    QUANTITY,
    REVENUE,
    Metric,
)

NEVER_EXPIRES = -1


def increments(orders: DataFrame, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Unpivot each valid order into one `(metric, day, dim, value, arrival_ts)` row per metric.

    Unlike the batch view, the hourly counter includes orders with no ID.
    """
    deltas = {
        REVENUE: F.col("amount"),
        QUANTITY: F.col("quantity").cast(EXACT_DECIMAL_TYPE),
        ORDERS: F.lit(1).cast(EXACT_DECIMAL_TYPE),
    }
    stack_args = [
        arg
        for metric in metrics
        for arg in (F.lit(metric.name), views.dimension_key(metric), deltas[metric])
    ]
    unpivoted = orders.select(
        "day",
        "arrival_ts",
        F.stack(F.lit(len(metrics)), *stack_args).alias("metric", "dim", "value"),
    )
    return unpivoted.select(*COUNTER_KEY, "value", "arrival_ts")


def totals(orders: DataFrame, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Compute counter totals, ignoring expiry. Supports batch and streaming DataFrames."""
    return cast_amounts_to_long(
        increments(orders, metrics)
        .groupBy(*COUNTER_KEY)
        .agg(F.try_sum("value").alias("value"))
    )


def replay(orders: DataFrame, lifetime: timedelta = COUNTER_TTL) -> DataFrame:
    """Replay valid orders into one row per counter and TTL window, with its `increments` count and `value`."""
    updates = increments(orders).withColumn("increments", F.lit(1))
    return cast_amounts_to_long(
        expiry.aggregate_ttl_windows(
            updates, COUNTER_KEY, ["increments", "value"], lifetime
        )
    )


def advance(counters: DataFrame, orders: DataFrame, lifetime: timedelta) -> DataFrame:
    """Apply `orders` to the current state and return the new `value` and `expires_at` of each changed counter.

    An existing counter is replayed as a single increment of its full value at its creation time. A value that
    overflows 64 bits becomes null and stays null until the counter expires.
    """
    created_at = add_duration(F.col("expires_at"), -lifetime)
    initial_state = counters.select(
        *COUNTER_KEY,
        "value",
        created_at.alias("arrival_ts"),
        F.lit(0).alias("increments"),
    )
    updates = increments(orders).withColumn("increments", F.lit(1))
    ttl_windows = expiry.aggregate_ttl_windows(
        initial_state.unionByName(updates),
        COUNTER_KEY,
        ["increments", "value"],
        lifetime,
    )
    changed = get_latest_records(ttl_windows, COUNTER_KEY, ["created_at"]).filter(
        F.col("increments") > 0
    )
    return cast_amounts_to_long(changed.select(*COUNTER_KEY, "value", "expires_at"))


def current(changelog: DataFrame) -> DataFrame:
    """Return the latest published state of every counter, including expired ones."""
    return get_latest_records(changelog, COUNTER_KEY, ["batch_id"])


def live(changelog: DataFrame, now: datetime) -> DataFrame:
    """Return the counters that are unexpired at `now`. An expired counter never falls back to an older state."""
    return current(changelog).filter(
        is_live_at(F.col("expires_at"), timestamp_lit(now))
    )


def is_live_at(expires_at: Column, timestamp: Column) -> Column:
    """Check whether a counter is unexpired at `timestamp`. A null `expires_at` means it never expires."""
    return expires_at.isNull() | (expires_at > timestamp)


def export_live_counters(changelog: DataFrame, now: datetime) -> DataFrame:
    """Return the live counters as key-value entries, with the remaining TTL rounded up to whole seconds."""
    prefix = F.coalesce(
        *[
            F.when(F.col("metric") == metric.name, metric.counter_prefix)
            for metric in METRICS
        ]
    )
    ttl_seconds = -floor_div(
        micros_between(F.col("expires_at"), timestamp_lit(now)), to_micros(SECOND)
    )
    return live(
        changelog.filter(F.col("metric").isin([metric.name for metric in METRICS])), now
    ).select(
        F.concat_ws(":", prefix, F.col("day").cast("string"), "dim").alias(
            "counter_key"
        ),
        "value",
        F.coalesce(ttl_seconds, F.lit(NEVER_EXPIRES)).alias("ttl_seconds"),
    )
