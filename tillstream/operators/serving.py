"""Serving layer: merge each day's batch view with its live counters.

The two layers are summed, so an order present in both is double-counted until its counter expires;
`operators.layers` measures that error. Results are computed for a whole table of days at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    HOURS_PER_DAY,
    day_filter,
    timestamp_lit,
    collect_days_up_to_limit,
    to_day,
    to_utc,
)
from tillstream.operators import counters, ordered, views
from tillstream.operators.frames import literal_array, union_all
from tillstream.schema import (
    COUNTER_KEY,
    MENU_CATEGORIES,
    METRICS,
    ORDERS,
    QUANTITY,
    REVENUE,
    TOP_ITEMS,
    Metric,
    Views,
)

HOUR_DIMS = tuple(f"{hour:02d}" for hour in range(HOURS_PER_DAY))
DATA_COLUMNS = {REVENUE: "revenue_data", QUANTITY: "item_data", ORDERS: "hour_data"}
# Identifies a chart: the entries of one metric on one day.
CHART_KEY = ("metric", "day")

Days = date | str | Iterable[date | str] | None


@dataclass(frozen=True)
class DailyMetrics:
    """Metrics as of `now` for the distinct dates in `days`, from view versions and counters filtered to those dates."""

    versions: Views
    counter_log: DataFrame
    days: DataFrame
    now: datetime
    categories: Sequence[str] = MENU_CATEGORIES

    @classmethod
    def for_days(
        cls,
        versions: Views,
        counter_log: DataFrame,
        days: Days = None,
        now: datetime | None = None,
        categories: Sequence[str] = MENU_CATEGORIES,
    ) -> DailyMetrics:
        """Build metrics for one or more days, defaulting to today in UTC as of the current time.

        An invalid date raises `ValueError`. Only the requested days are read from storage.
        """
        now = to_utc(now)
        requested_days = now.date() if days is None else days
        dates = sorted(
            {
                to_day(day)
                for day in (
                    [requested_days]
                    if isinstance(requested_days, (date, str))
                    else requested_days
                )
            }
        )
        is_requested_day = day_filter(dates)
        day_col = F.explode(
            literal_array(map(str, dates), "string").cast("array<date>")
        ).alias("day")
        pruned_versions = {
            metric: df.filter(is_requested_day) for metric, df in versions.items()
        }
        days_df = counter_log.sparkSession.range(1).select(day_col)
        return cls(
            pruned_versions,
            counter_log.filter(is_requested_day),
            days_df,
            now,
            categories,
        )

    @classmethod
    def for_table(
        cls, versions: Views, counter_log: DataFrame, days: DataFrame, now: datetime
    ) -> DailyMetrics:
        """Build metrics for each `day` in a table, using predicate pushdown for few days and a semi join for many."""
        (collected_days,) = days.agg(collect_days_up_to_limit()).first()
        if collected_days is not None:
            return cls.for_days(versions, counter_log, collected_days, now)
        days = days.select("day").dropna().distinct()
        pruned_versions = {
            metric: df.join(days, "day", "left_semi") for metric, df in versions.items()
        }
        return cls(
            pruned_versions, counter_log.join(days, "day", "left_semi"), days, now
        )

    def merged(self, metrics: Sequence[Metric] = METRICS) -> DataFrame:
        """Return each served key with its `batch_value`, `speed_value`, their sum `value` and its `label`, unordered.

        Menu categories and the 24 hours are always included, defaulting to 0. Counters for other categories and
        hours are ignored: those categories report only their batch value, and those hours are excluded.
        Items from either layer are included. Requesting revenue widens `value` to double, so quantity and orders
        are also returned as the integer `count`.

        Each table is scanned once, and a single aggregation selects the latest row of both layers for all metrics.
        """
        fixed_dims = {REVENUE: self.categories, ORDERS: HOUR_DIMS}
        dim_filters = {
            metric: (
                F.col("dim").isin(*fixed_dims[metric])
                if metric in fixed_dims
                else F.lit(True)
            )
            for metric in metrics
        }
        counter_filter = reduce(
            or_,
            [
                (F.col("metric") == metric.name) & dim_filters[metric]
                for metric in metrics
            ],
        )
        source_dfs = [
            self.counter_log.filter(counter_filter).select(
                *COUNTER_KEY, "value", "expires_at", "batch_id"
            )
        ]
        for metric in metrics:
            batch_df = _stored_metric_values(metric, self.versions[metric])
            source_dfs.append(
                batch_df.filter(dim_filters[metric]) if metric is ORDERS else batch_df
            )
            if metric in fixed_dims:
                dim_col = F.explode(literal_array(fixed_dims[metric], "string")).alias(
                    "dim"
                )
                source_dfs.append(
                    self.days.select(F.lit(metric.name).alias("metric"), "day", dim_col)
                )

        is_live = counters.is_live_at(F.col("expires_at"), timestamp_lit(self.now))
        speed_value = F.coalesce(
            F.max_by(F.when(is_live, F.col("value")), "batch_id"), F.lit(0)
        )
        batch_value, batch_count = (
            F.coalesce(F.max_by(name, "version"), F.lit(0))
            for name in ("figure", "count")
        )
        merged_df = (
            union_all(source_dfs)
            .groupBy(*COUNTER_KEY)
            .agg(
                (
                    F.bool_or(F.col("batch_id").isNull())
                    | F.max_by(is_live, "batch_id")
                ).alias("exists"),
                batch_value.alias("batch_value"),
                speed_value.alias("speed_value"),
                F.try_add(batch_value, speed_value).alias("value"),
                F.when(
                    F.col("metric") != REVENUE.name, F.try_add(batch_count, speed_value)
                ).alias("count"),
                F.concat(
                    "dim", F.when(F.col("metric") == ORDERS.name, ":00").otherwise("")
                ).alias("label"),
            )
        )
        return merged_df.filter("exists").drop("exists")

    def served(
        self, metrics: Sequence[Metric] = METRICS, limit: int = TOP_ITEMS
    ) -> DataFrame:
        """Return the `merged` rows with their `position` in each chart, keeping only the top `limit` items.

        Items are ranked by value and limited after the layers are summed; a limit of -n drops the last n.
        Categories and hours are sorted by name.
        """
        position = F.row_number().over(
            Window.partitionBy(*CHART_KEY).orderBy(*serving_order())
        )
        non_item_metrics = [metric for metric in metrics if metric is not QUANTITY]
        if QUANTITY not in metrics:
            return self.merged(metrics).withColumn("position", position)
        if not non_item_metrics:
            return _top_items(self.merged(metrics), limit)
        if (
            not 0
            < limit
            < ordered.get_window_group_limit_threshold(self.days.sparkSession)
        ):
            return self.served(non_item_metrics).unionByName(
                self.served([QUANTITY], limit)
            )
        # Give each category and hour its own ranking group so the top-N filter drops only items.
        rank_group = F.when(F.col("metric") == QUANTITY.name, "").otherwise(
            F.col("dim")
        )
        candidates_df = self.merged(metrics).withColumn("contest", rank_group)
        top_n_df = ordered.top_n_per_group(
            candidates_df, [*CHART_KEY, "contest"], serving_order(), limit
        ).drop("contest")
        return top_n_df.withColumn("position", position)

    def table(self, metric: Metric, limit: int = TOP_ITEMS) -> DataFrame:
        """Return one metric with its own column names, such as `(day, position, category, revenue)`."""
        served_df = self.served([metric], limit).select(
            "day", "position", "label", "value"
        )
        return served_df.withColumnsRenamed(
            {"label": metric.dimension, "value": metric.name}
        )

    def series(self, limit: int = TOP_ITEMS) -> DataFrame:
        """Return all three metrics as chart series: `(day, metric, position, label, value)`."""
        return self.served(METRICS, limit).select(
            "day", "metric", "position", "label", F.col("value").cast("double")
        )

    def envelopes(
        self, limit: int = TOP_ITEMS, metrics: Sequence[Metric] = METRICS
    ) -> DataFrame:
        """Return one row per day with a sorted, possibly empty array of entries for each metric."""
        daily_groups = union_all([self.days, self.served(metrics, limit)]).groupBy(
            F.col("day").cast("string").alias("day")
        )
        return daily_groups.agg(
            *[_entries(metric).alias(DATA_COLUMNS[metric]) for metric in metrics]
        )

    def documents(
        self, limit: int = TOP_ITEMS, metrics: Sequence[Metric] = METRICS
    ) -> DataFrame:
        """Return one JSON `document` with the fields `day` and `data` for each day and `route`."""
        stack_args = []
        for metric in metrics:
            stack_args += [
                F.lit(metric.route),
                F.to_json(F.struct("day", F.col(DATA_COLUMNS[metric]).alias("data"))),
            ]
        unpivot_expr = F.stack(F.lit(len(metrics)), *stack_args).alias(
            "route", "document"
        )
        return self.envelopes(limit, metrics).select("day", unpivot_expr)


def serving_order() -> list[Column]:
    """Return the sort order within a chart: items by descending quantity, everything else by name."""
    return [
        F.when(F.col("metric") == QUANTITY.name, F.col("count")).desc(),
        F.asc("dim"),
    ]


def _stored_metric_values(metric: Metric, versions: DataFrame) -> DataFrame:
    count = F.lit(None).cast("long") if metric is REVENUE else F.col(metric.name)
    values_df = versions.select(
        F.lit(metric.name),
        "day",
        views.dimension_key(metric),
        metric.name,
        count,
        views.version_number(),
    )
    return values_df.toDF(*COUNTER_KEY, "figure", "count", "version")


def _top_items(items: DataFrame, limit: int) -> DataFrame:
    if limit >= 0:
        return ordered.top_n_per_group(items, ["day"], serving_order(), limit)
    reverse_ranked_df = ordered.with_row_number(
        items, ["day"], [F.asc("count"), F.desc("dim")]
    )
    ranked_df = ordered.with_row_number(
        reverse_ranked_df.filter(F.col("position") > -limit).drop("position"),
        ["day"],
        serving_order(),
    )
    return ranked_df.withColumn("position", F.col("position").cast("int"))


def _entries(metric: Metric) -> Column:
    value = F.col("value" if metric is REVENUE else "count")
    entry = F.struct(
        F.col("label").alias(metric.dimension), value.alias(metric.name)
    ).alias("entry")
    return F.sort_array(
        F.collect_list(
            F.when(F.col("metric") == metric.name, F.struct("position", entry))
        )
    )["entry"]
