"""Non-expiring totals maintained by Spark streaming aggregations.

No watermark is set, so an order counts toward its own day or window however late it arrives. Spark
pre-aggregates each task's rows before the shuffle, so a hot key costs one state store update per task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.functions.clock import day_filter, collect_days_up_to_limit, to_micros
from tillstream.operators import counters, layers, ordered, orders, views
from tillstream.schema import COUNTER_KEY, QUANTITY, TOP_ITEMS
from tillstream.sources.counter_store import CounterStore
from tillstream.sources.store import Commit, Store
from tillstream.streaming.runner import KeyedLog, start_transactional_stream
from tillstream.streaming.speed import COUNTERS

ITEM_TOTALS = KeyedLog("item_totals", COUNTER_KEY, partition_by=["day"])
TOP_ITEM_RANKING = KeyedLog("ranking", ("day", "position"))
REVENUE_WINDOWS = KeyedLog("windows", ("window_start", "category"))


def start_running_totals(
    events: DataFrame, store: CounterStore, interval: timedelta | None = None
) -> StreamingQuery:
    """Publish the three metrics for a stream of typed orders as non-expiring counters."""
    totals = counters.totals(orders.filter_valid(events)).withColumn(
        "expires_at", F.lit(None).cast("timestamp_ltz")
    )
    return COUNTERS.start(totals, store, interval)


def start_sliding_revenue(
    events: DataFrame,
    store: Store,
    length: timedelta = timedelta(minutes=60),
    slide: timedelta = timedelta(minutes=15),
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Publish order count and revenue per category over sliding UTC windows to `REVENUE_WINDOWS`."""
    store.pin(length_micros=to_micros(length), slide_micros=to_micros(slide))
    valid_orders = orders.with_instant(events).dropna(
        subset=["instant", "category", "amount"]
    )
    window = F.window(
        "instant",
        f"{to_micros(length)} microseconds",
        f"{to_micros(slide)} microseconds",
    )
    totals = valid_orders.groupBy(window, "category").agg(
        F.count("*").alias("orders"), F.try_sum("amount").alias("revenue")
    )
    window_totals = totals.select(
        F.col("window.start").alias("window_start"), "category", "orders", "revenue"
    )
    return REVENUE_WINDOWS.start(cast_amounts_to_long(window_totals), store, interval)


def start_top_items(
    events: DataFrame,
    item_versions: DataFrame,
    store: Store,
    limit: int = TOP_ITEMS,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Publish each day's top items by combined streaming and batch quantity to `TOP_ITEM_RANKING`.

    A refund can drop an item from the top N, so each updated day is re-ranked over all its items. Other days
    are not read. Days in the batch view are ranked before the first order arrives.
    """

    def rank_items(versions: DataFrame, stream_totals: DataFrame) -> DataFrame:
        merged = layers.add(
            views.to_metric_values(views.current({QUANTITY: versions})), stream_totals
        )
        top_items = ordered.top_n_per_group(
            merged, ["day"], [F.desc("value"), F.asc("dim")], limit
        )
        return top_items.select(
            "day",
            "position",
            F.col("dim").alias("item_id"),
            F.col("value").alias("quantity"),
        )

    def update_ranking(updates: DataFrame, commit: Commit) -> None:
        ITEM_TOTALS.publish(commit, updates)
        (days,) = (
            commit.added(ITEM_TOTALS.table).agg(collect_days_up_to_limit()).first()
        )
        totals = ITEM_TOTALS.newest(
            commit.read(ITEM_TOTALS.table).filter(day_filter(days))
        )
        TOP_ITEM_RANKING.publish(
            commit, rank_items(item_versions.filter(day_filter(days)), totals)
        )

    store.pin(limit=limit)
    stream_totals = counters.totals(orders.filter_valid(events), [QUANTITY])
    with store.commit() as init_commit:
        if TOP_ITEM_RANKING.table not in init_commit.tables:
            empty_totals = init_commit.before.read(
                ITEM_TOTALS.table, stream_totals.schema
            )
            TOP_ITEM_RANKING.publish(
                init_commit, rank_items(item_versions, empty_totals)
            )
    return start_transactional_stream(
        stream_totals, store, update_ranking, interval, output_mode="update"
    )
