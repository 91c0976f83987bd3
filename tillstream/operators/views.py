"""Compute the three batch views from orders and read their stored versions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import zero_pad_hour
from tillstream.operators.frames import get_latest_records, union_all
from tillstream.schema import COUNTER_KEY, METRICS, ORDERS, Metric, Views

VERSION_COLUMNS = ("updated_at", "run_id")
MEASURES = ("revenue", "quantity", "orders")


def aggregate(orders: DataFrame, metric: Metric) -> DataFrame:
    """Aggregate valid orders into the view for `metric`. Revenue is summed exactly before being cast to double."""
    agg_exprs = _measure_aggregates()
    view = orders.groupBy(*metric.key).agg(
        *[agg_exprs[name].alias(name) for name in metric.measures]
    )
    return view.to(metric.columns)


def aggregate_all(orders: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate all three views in a single pass over the orders. Use `split` to separate them.

    `also_by` adds a fourth grouping set to the same pass. `row_count` is the number of rows in each group.
    """
    grouping_sets = [metric.key for metric in METRICS] + (
        [list(also_by)] if also_by else []
    )
    columns = dict.fromkeys(
        name for grouping_set in grouping_sets for name in grouping_set
    )
    agg_exprs = [expr.alias(name) for name, expr in _measure_aggregates().items()]
    return orders.groupingSets(grouping_sets, *columns).agg(
        *agg_exprs, F.count("*").alias("row_count")
    )


def split(totals: DataFrame) -> Views:
    """Split the result of `aggregate_all` into the three views, keeping revenue as an exact integer."""
    return {
        metric: totals.dropna(subset=metric.key).select(*metric.columns.names)
        for metric in METRICS
    }


def current(versions: Views) -> Views:
    """Return the latest version of each key. Keys not written by later runs keep their previous version."""
    return {
        metric: get_latest_records(
            df.withColumn("_version", version_number()), metric.key, ["_version"]
        ).drop("_version")
        for metric, df in versions.items()
    }


def version_number() -> Column:
    """Pack `(updated_at, run_id)` into one order-preserving number so Spark can aggregate without sorting."""
    return F.unix_micros("updated_at").cast("decimal(18,0)") * Decimal(2**64) + F.col(
        "run_id"
    )


def dimension_key(metric: Metric) -> Column:
    """Return a metric's dimension as the string used in its counter key. Hours are zero-padded to two digits."""
    return zero_pad_hour(F.col("hour")) if metric is ORDERS else F.col(metric.dimension)


def to_metric_values(views: Views, *extra_cols: str) -> DataFrame:
    """Return the served value of every view row as `(metric, day, dim, value)`, plus any `extra_cols`."""
    return union_all(
        df.select(
            F.lit(metric.name), "day", dimension_key(metric), metric.name, *extra_cols
        ).toDF(*COUNTER_KEY, "value", *extra_cols)
        for metric, df in views.items()
    )


def union_views(views: Views, *extra_cols: str) -> DataFrame:
    """Union the views as `(view_name, day, dim)` plus all measures. Measures missing from a view are null."""
    combined = union_all(
        df.withColumns({"view_name": F.lit(metric.view), "dim": dimension_key(metric)})
        for metric, df in views.items()
    )
    return combined.select("view_name", "day", "dim", *MEASURES, *extra_cols)


def row_counts(views: Views) -> DataFrame:
    """Return one `(view_name, row_count)` row per view, including empty views."""
    return union_all(
        df.agg(F.lit(metric.view).alias("view_name"), F.count("*").alias("row_count"))
        for metric, df in views.items()
    )


def register(versions: Views) -> None:
    """Register each view's current rows as a Spark SQL temporary view of the same name."""
    for metric, df in current(versions).items():
        df.createOrReplaceTempView(metric.view)


def _measure_aggregates() -> dict[str, Column]:
    return {
        "revenue": F.try_sum("amount"),
        "quantity": F.try_sum("quantity"),
        "orders": F.count("order_id"),
    }
