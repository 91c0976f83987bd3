"""Serving layer queries that merge batch views with live counters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.functions.clock import timestamp_lit
from tillstream.jobs import view_runs
from tillstream.operators import requests
from tillstream.operators.serving import DailyMetrics, Days
from tillstream.plans.timeline import LAST_BATCH_RUN, NOW
from tillstream.schema import (
    COUNTER_KEY,
    ORDERS,
    QUANTITY,
    REFRESH_INTERVAL,
    REVENUE,
    TOP_ITEMS,
)
from tillstream.sources.replay import Replay
from tillstream.sources.tables import read_table, read_versions
from tillstream.sources.topic import FolderTopic
from tillstream.streaming import dashboard
from tillstream.streaming.runner import running, wait_for
from tillstream.system import OrderAnalytics
from tillstream.workspace import create_temp_dir, run_concurrently

_LAYER_COLUMNS = (*COUNTER_KEY, "batch_value", "speed_value", "value")


def revenue_by_category(
    spark: SparkSession, data_dir: str, days: Days = None, now: datetime = NOW
) -> DataFrame:
    """Return revenue per category for `days`, defaulting to all days requested in `metric_requests`."""
    return _load_daily_metrics(spark, data_dir, days, now).table(REVENUE)


def top_items(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    limit: int = TOP_ITEMS,
    now: datetime = NOW,
) -> DataFrame:
    """Return the best-selling items for `days`, defaulting to all days requested in `metric_requests`."""
    return _load_daily_metrics(spark, data_dir, days, now).table(QUANTITY, limit)


def orders_per_hour(
    spark: SparkSession, data_dir: str, days: Days = None, now: datetime = NOW
) -> DataFrame:
    """Return the 24 hourly order counts for `days`, defaulting to all days requested in `metric_requests`."""
    return _load_daily_metrics(spark, data_dir, days, now).table(ORDERS)


def daily_snapshot(
    spark: SparkSession, data_dir: str, now: datetime | None = NOW
) -> DataFrame:
    """Return the three chart series for the day of `now`, or for the current day if `now` is None."""
    counter_log = read_table(spark, data_dir, "counter_log")
    return DailyMetrics.for_days(
        read_versions(spark, data_dir), counter_log, now=now
    ).series()


def metric_envelope(
    spark: SparkSession, data_dir: str, days: Days = None, now: datetime = NOW
) -> DataFrame:
    """Return one row per day with the three metric results nested as ordered arrays."""
    return _load_daily_metrics(spark, data_dir, days, now).envelopes()


def metric_documents(
    spark: SparkSession, data_dir: str, days: Days = None, now: datetime = NOW
) -> DataFrame:
    """Build the JSON response for each route and day, ready to be served by a web server or cache."""
    return _load_daily_metrics(spark, data_dir, days, now).documents()


def served_layers(
    spark: SparkSession, data_dir: str, days: Days = None, now: datetime = NOW
) -> DataFrame:
    """Break down each metric value into its batch and speed layer contributions, without the top-N item limit."""
    return (
        _load_daily_metrics(spark, data_dir, days, now).merged().select(*_LAYER_COLUMNS)
    )


def serve_metric_requests(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Validate each request and build the response for its route, day and limit."""
    metric_requests = read_table(spark, data_dir, "metric_requests")
    counter_log = read_table(spark, data_dir, "counter_log")
    return requests.build_responses(
        metric_requests, read_versions(spark, data_dir), counter_log, now
    )


def revenue_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time revenue values served to each past request."""
    metric_requests = read_table(spark, data_dir, "metric_requests")
    counter_log = read_table(spark, data_dir, "counter_log")
    return requests.revenue_as_served(
        metric_requests, read_table(spark, data_dir, "revenue_versions"), counter_log
    )


def topic_to_metrics(
    spark: SparkSession,
    data_dir: str,
    batch_run_at: datetime = LAST_BATCH_RUN,
    now: datetime = NOW,
) -> DataFrame:
    """Run the pipeline end to end with one batch run, and return each served value broken down by layer."""
    replay, system = _create_replay_system(spark, data_dir, batch_run_at, now)
    replay.run_to_stop(system.catch_up)
    view_runs.build(system.archive, system.views)
    replay.run(system.catch_up)
    counter_log = system.counters.log()
    metrics = DailyMetrics.for_table(
        system.views.exact_versions(), counter_log, counter_log, now
    )
    return cast_amounts_to_long(metrics.served().select(*_LAYER_COLUMNS))


def live_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    interval: timedelta = REFRESH_INTERVAL,
    batch_run_at: datetime = LAST_BATCH_RUN,
    now: datetime = NOW,
) -> DataFrame:
    """Refresh the dashboard on a processing-time trigger and return the series from every refresh.

    Archiving, counter updates and a batch recompute run concurrently with the refreshes.
    """
    replay, system = _create_replay_system(spark, data_dir, batch_run_at, now)
    system.views.import_versions(read_versions(spark, data_dir))
    with running(
        system.start_dashboard(interval, clock=lambda: now, keep_history=True)
    ) as dashboard_query:
        replay.run_to_stop(system.catch_up)
        run_concurrently(spark, system.recompute, lambda: replay.run(system.catch_up))
        wait_for(
            dashboard_query,
            lambda: dashboard.is_up_to_date(
                system.views, system.counters, system.board
            ),
        )
    return system.board.read(dashboard.SERIES_TABLE)


def _load_daily_metrics(
    spark: SparkSession, data_dir: str, days: Days, now: datetime
) -> DailyMetrics:
    versions = read_versions(spark, data_dir)
    counter_log = read_table(spark, data_dir, "counter_log")
    if days is not None:
        return DailyMetrics.for_days(versions, counter_log, days, now)
    requested_days = requests.requested_days(
        read_table(spark, data_dir, "metric_requests")
    )
    return DailyMetrics.for_table(versions, counter_log, requested_days, now)


def _create_replay_system(
    spark: SparkSession, data_dir: str, batch_run_at: datetime, now: datetime
) -> tuple[Replay, OrderAnalytics]:
    """Create an empty system and a replay that feeds its topic in two stages: up to `batch_run_at`, then up to `now`."""
    replay = Replay(
        read_table(spark, data_dir, "order_messages").filter(
            F.col("arrival_ts") < timestamp_lit(now)
        ),
        batch_run_at,
    )
    return replay, OrderAnalytics(
        spark, FolderTopic(replay.folder), create_temp_dir(spark, "system")
    )
