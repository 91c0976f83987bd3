"""Dropping redelivered orders from a stream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.clock import to_micros, period_number, add_duration
from tillstream.operators.frames import union_all
from tillstream.operators.skew import broadcast_if_small
from tillstream.schema import ORDER_SCHEMA, ORDER_EVENT_SCHEMA, ORDER_FIELDS, struct_of
from tillstream.sources.store import Commit, Store
from tillstream.streaming.runner import (
    KeyedLog,
    arrival_high_watermark,
    start_transactional_stream,
)
from tillstream.workspace import run_concurrently

DEDUPE_WINDOW = timedelta(hours=2)
DEDUPLICATED_TABLE = "passed"
RECENT_ORDERS = KeyedLog("recent_orders", ORDER_FIELDS)

_SEEN_ORDER_SCHEMA = StructType(
    ORDER_SCHEMA.fields + struct_of(seen_at="timestamp").fields
)


def start_dedupe(
    events: DataFrame,
    store: Store,
    memory: timedelta = DEDUPE_WINDOW,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Pass on each order unless an equal copy arrived within `memory` before it; read them with `passed_orders`.

    Orders without an id all pass. Every copy, even a dropped one, renews the memory, which
    `dropDuplicatesWithinWatermark` does not do. A watermark would also discard an order that others overtook;
    here it counts as arriving when it is seen. The job's state is a table of the last `memory` of orders, and
    stays that small even if one micro-batch holds a backlog of weeks.
    """
    store.pin(memory_micros=to_micros(memory))
    return start_transactional_stream(
        events, store, partial(_deduplicate_batch, memory=memory), interval
    )


def read_deduplicated_orders(store: Store) -> DataFrame:
    """Every order that has been passed on, once."""
    return store.read(DEDUPLICATED_TABLE, ORDER_EVENT_SCHEMA)


def _deduplicate_batch(batch: DataFrame, commit: Commit, memory: timedelta) -> None:
    def can_still_match() -> Column:
        return F.col("seen_at") >= add_duration(
            arrival_high_watermark(commit.notes), -memory
        )

    remembered = commit.before.read(RECENT_ORDERS.table, _SEEN_ORDER_SCHEMA).filter(
        can_still_match()
    )
    arrived = batch.withColumn(
        "seen_at", F.greatest("arrival_ts", arrival_high_watermark(commit.notes))
    )
    (last,) = arrived.agg(F.unix_micros(F.max("seen_at"))).first()
    if last is None:
        return
    commit.notes["clock"] = last

    has_id = F.col("order_id").isNotNull()
    ids = broadcast_if_small(
        arrived.filter(has_id).select("order_id").distinct(), F.octet_length("order_id")
    )
    namesakes = remembered.join(ids, "order_id", "left_semi")
    passed = union_all(
        [
            _drop_duplicates_within_window(arrived.filter(has_id), namesakes, memory),
            arrived.filter(~has_id),
        ]
    )
    recent = (
        arrived.filter(has_id & can_still_match())
        .groupBy(*ORDER_FIELDS)
        .agg(F.max("seen_at").alias("seen_at"))
    )
    run_concurrently(
        batch.sparkSession,
        lambda: commit.append(
            DEDUPLICATED_TABLE, passed.select(*ORDER_EVENT_SCHEMA.names)
        ),
        lambda: RECENT_ORDERS.publish(commit, recent, keep=can_still_match()),
    )


def _drop_duplicates_within_window(
    arrived: DataFrame, remembered: DataFrame, memory: timedelta
) -> DataFrame:
    """The arrived orders with no copy, arrived or remembered, within `memory` before them.

    In a period as long as the memory only the first copy can pass. So copies are reduced to one row per
    period before the shuffle, however many there are.
    """
    period = period_number(F.col("seen_at"), memory).alias("period")
    periods = (
        union_all([arrived, remembered])
        .groupBy(*ORDER_FIELDS, period)
        .agg(
            F.min("arrival_ts").alias("arrival_ts"),
            F.min("seen_at").alias("first"),
            F.max("seen_at").alias("last"),
            F.bool_and(F.col("arrival_ts").isNotNull()).alias("none_remembered"),
        )
    )
    previous = F.lag("last").over(Window.partitionBy(*ORDER_FIELDS).orderBy("period"))
    forgotten = F.col("previous").isNull() | (
        F.col("first") > add_duration(F.col("previous"), memory)
    )
    return periods.withColumn("previous", previous).filter(
        F.col("none_remembered") & forgotten
    )
