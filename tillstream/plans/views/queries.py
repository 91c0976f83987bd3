"""Queries that compute, store, refresh and audit the batch views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.jobs import view_runs
from tillstream.operators import archive_audit, requests, view_audit, views
from tillstream.plans import scratch, timeline
from tillstream.schema import ORDERS, QUANTITY, REVENUE, Views
from tillstream.sources.archive import PARTITION_COLUMNS
from tillstream.sources.tables import read_table, read_valid_orders, read_versions
from tillstream.sources.view_store import ViewStore
from tillstream.streaming.view_follower import start_incremental_view_updates
from tillstream.workspace import materialize, run_concurrently

_METRIC_VALUES_BY_DAY_SQL = """
    SELECT * FROM (
        SELECT 'revenue' AS metric, day, category AS dim, revenue AS value FROM batch_revenue_by_category
        UNION ALL
        SELECT 'quantity', day, item_id, CAST(quantity AS DOUBLE) FROM batch_top_items
        UNION ALL
        SELECT 'orders', day, format_string('%02d', hour), CAST(orders AS DOUBLE) FROM batch_orders_per_hour
    )
    WHERE day IN (SELECT day FROM {days})
"""


def batch_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and order count by day and category."""
    return views.aggregate(read_valid_orders(spark, data_dir), REVENUE)


def batch_item_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by day and item."""
    return views.aggregate(read_valid_orders(spark, data_dir), QUANTITY)


def batch_orders_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that have an ID, by day and hour."""
    return views.aggregate(read_valid_orders(spark, data_dir), ORDERS)


def create_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view tables, import the stored versions and rerun creation; return version counts per view and day."""
    store = scratch.new_views(spark)
    store.create()
    store.import_versions(read_versions(spark, data_dir))
    store.create()
    return view_audit.version_counts(store.versions())


def build_batch_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three views from the archive's gzip files and return the stored rows."""
    store = scratch.new_views(spark)
    view_runs.build(scratch.restore_archive(spark, data_dir), store)
    return views.union_views(store.versions())


def recompute_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the views on top of the stored versions and compact them; `refreshed` flags the recomputed keys."""
    archive, store = run_concurrently(
        spark,
        lambda: scratch.restore_archive(spark, data_dir),
        lambda: scratch.restore_views(spark, data_dir),
    )
    is_refreshed = F.col("run_id") > store.last_run_id()
    view_runs.recompute(archive, store)
    return (
        views.union_views(store.versions(), "run_id")
        .withColumn("refreshed", is_refreshed)
        .drop("run_id")
    )


def compact_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored views to drop superseded and duplicate rows, and return the remaining rows."""
    store = scratch.restore_views(spark, data_dir)
    store.compact()
    return views.union_views(store.versions(), *views.VERSION_COLUMNS)


def view_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's distinct key count, which equals its row count after compaction."""
    return views.row_counts(views.current(read_versions(spark, data_dir)))


def view_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the registered views for current metric values, passing the requested days to the SQL as a DataFrame."""
    views.register(read_versions(spark, data_dir))
    days = requests.requested_days(read_table(spark, data_dir, "metric_requests"))
    return spark.sql(_METRIC_VALUES_BY_DAY_SQL, days=days)


def incremental_view_refresh(
    spark: SparkSession,
    data_dir: str,
    first_new_folder: date = timeline.FIRST_NEW_FOLDER,
) -> DataFrame:
    """Build the views from older partitions, add the rest and refresh twice; return each key's old and new total."""
    old_lines, new_lines = _split_archive(spark, data_dir, first_new_folder)
    archive = scratch.new_archive(spark)
    store = scratch.new_views(spark)
    archive.add(old_lines)
    view_runs.build(archive, store)
    totals_before = _exact_totals(store)
    archive.add(new_lines)
    view_runs.refresh(archive, store)
    view_runs.refresh(archive, store)
    return view_audit.compare_views(
        totals_before, _exact_totals(store), "old_value", "value", "long"
    )


def stream_view_upsert(
    spark: SparkSession,
    data_dir: str,
    first_new_folder: date = timeline.FIRST_NEW_FOLDER,
) -> DataFrame:
    """Stream the archive into the views, restarting for the newer partitions; return each key's final total."""
    old_lines, new_lines = _split_archive(spark, data_dir, first_new_folder)
    archive = scratch.new_archive(spark)
    store = scratch.new_views(spark)
    archive.add(old_lines)
    files_per_trigger = old_lines.select(*PARTITION_COLUMNS).distinct().count() // 2 + 1
    start_incremental_view_updates(
        archive, store, max_files=files_per_trigger
    ).awaitTermination()
    archive.add(new_lines)
    start_incremental_view_updates(archive, store).awaitTermination()
    return cast_amounts_to_long(views.to_metric_values(_exact_totals(store)))


def backfill_views(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = timeline.BACKFILL.first,
    last_day: date | str = timeline.BACKFILL.last,
) -> DataFrame:
    """Backfill a date range in the stored views and return each key's old and new value."""
    store = scratch.restore_views(spark, data_dir)
    views_before = views.current(store.versions())
    view_runs.recompute_days(
        read_table(spark, data_dir, "archive_lines"), store, first_day, last_day
    )
    return view_audit.compare_views(
        views_before, views.current(store.versions()), "old_value", "value", "double"
    )


def view_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored value with the value recomputed from the archive."""
    archived_orders = archive_audit.archived_orders(
        read_table(spark, data_dir, "archive_lines")
    )
    recomputed_views = views.split(
        materialize(views.aggregate_all(archived_orders), "fresh-views")
    )
    return view_audit.detect_drift(read_versions(spark, data_dir), recomputed_views)


def view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restatement history of the published metrics, with each value's validity period."""
    return view_audit.restatement_history(read_versions(spark, data_dir))


def view_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the three views agree for each day. A run that fails between writes leaves them inconsistent."""
    return view_audit.check_consistency(read_versions(spark, data_dir))


def _split_archive(
    spark: SparkSession, data_dir: str, first_new_folder: date
) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "archive_lines")
    is_new = F.col("dt") >= first_new_folder.isoformat()
    return lines.filter(~is_new), lines.filter(is_new)


def _exact_totals(store: ViewStore) -> Views:
    return views.current(store.exact_versions())
