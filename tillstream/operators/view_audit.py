"""Audits of the stored views: version counts, drift, restatement history and consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators import views
from tillstream.operators.frames import get_latest_records, sum_or_zero, union_all
from tillstream.schema import COUNTER_KEY, ORDERS, QUANTITY, REVENUE, Metric, Views


def version_counts(versions: Views) -> DataFrame:
    """Count stored rows and distinct keys per view and day. The difference is how many rows compaction would remove."""
    return (
        views.union_views(versions, "updated_at")
        .groupBy("view_name", "day")
        .agg(
            F.count("*").alias("version_rows"),
            F.count_distinct("dim").alias("key_count"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def detect_drift(versions: Views, recomputed: Views) -> DataFrame:
    """Compare stored and recomputed values per key, assigning a status of `missing`, `stale`, `same` or `differs`."""
    stored_value = F.col("stored_value")
    fresh_value = F.col("fresh_value")
    status = (
        F.when(stored_value.isNull(), "missing")
        .when(fresh_value.isNull(), "stale")
        .when(stored_value == fresh_value, "same")
        .otherwise("differs")
    )
    return compare_views(
        views.current(versions), recomputed, "stored_value", "fresh_value", "double"
    ).withColumn("status", status)


def compare_views(
    left: Views, right: Views, left_name: str, right_name: str, value_type: str
) -> DataFrame:
    """Return the metric values of two view snapshots side by side, with one row per key present in either."""
    sides = [
        views.to_metric_values(side).select(
            *COUNTER_KEY, F.col("value").try_cast(value_type).alias(name)
        )
        for side, name in ((left, left_name), (right, right_name))
    ]
    return (
        union_all(sides)
        .groupBy(*COUNTER_KEY)
        .agg(*[F.max(name).alias(name) for name in (left_name, right_name)])
    )


def restatement_history(versions: Views) -> DataFrame:
    """Return the validity interval of each metric value (SCD Type 2), with the delta of each restatement.

    Rows are deduplicated first, so the window processes at most one row per key and run.
    """
    deduplicated = get_latest_records(
        views.to_metric_values(versions, *views.VERSION_COLUMNS),
        [*COUNTER_KEY, "updated_at"],
        ["run_id"],
    )
    key_window = Window.partitionBy(*COUNTER_KEY).orderBy("updated_at")
    with_previous = deduplicated.withColumn("previous", F.lag("value").over(key_window))
    return with_previous.filter(~F.col("value").eqNullSafe(F.col("previous"))).select(
        *COUNTER_KEY,
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(key_window).alias("valid_to"),
        "run_id",
        "value",
        (F.col("value") - F.col("previous")).alias("delta"),
    )


def check_consistency(versions: Views) -> DataFrame:
    """Check, per day, whether the views have matching order counts and come from the same run."""
    daily_summary = (
        views.union_views(views.current(versions), "run_id")
        .groupBy("day")
        .agg(
            sum_or_zero(_column_for_view(REVENUE, "orders")).alias("category_orders"),
            sum_or_zero(_column_for_view(ORDERS, "orders")).alias("hour_orders"),
            F.max(_column_for_view(REVENUE, "run_id")).alias("revenue_run"),
            F.max(_column_for_view(QUANTITY, "run_id")).alias("item_run"),
            F.max(_column_for_view(ORDERS, "run_id")).alias("hour_run"),
        )
    )
    same_run = (F.col("revenue_run") == F.col("item_run")) & (
        F.col("item_run") == F.col("hour_run")
    )
    return daily_summary.withColumns(
        {
            "orders_agree": F.col("category_orders") == F.col("hour_orders"),
            "runs_agree": F.coalesce(same_run, F.lit(False)),
        }
    )


def _column_for_view(metric: Metric, column: str) -> Column:
    return F.when(F.col("view_name") == metric.view, F.col(column))
