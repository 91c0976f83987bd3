"""Build current and point-in-time responses for tables of metric requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import day_filter, collect_days_up_to_limit, parse_day
from tillstream.operators import counters, ordered
from tillstream.operators.frames import get_latest_records, union_all
from tillstream.operators.serving import CHART_KEY, DailyMetrics, serving_order
from tillstream.operators.skew import lookup
from tillstream.schema import (
    MENU_CATEGORIES,
    METRICS,
    QUANTITY,
    REVENUE,
    TOP_ITEMS,
    Views,
)
from tillstream.workspace import materialize, run_concurrently


def requested_days(requests: DataFrame) -> DataFrame:
    """Return the distinct valid dates requested across all routes."""
    return (
        requests.select(parse_day(F.col("day_param")).alias("day")).dropna().distinct()
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's `metric`, `day` and `limit`; set `refusal` to `not_found` or `bad_request` if invalid."""
    metric = F.coalesce(
        *[F.when(F.col("route") == spec.route, spec.name) for spec in METRICS]
    )
    limit_param = F.col("limit_param")
    limit = F.when(limit_param.isNull(), TOP_ITEMS).when(
        limit_param.rlike(r"\A-?[0-9]{1,9}\z"), limit_param.try_cast("int")
    )
    parsed_df = requests.withColumns(
        {"metric": metric, "day": parse_day(F.col("day_param")), "limit": limit}
    )
    is_malformed = F.col("day").isNull() | (
        (F.col("metric") == QUANTITY.name) & F.col("limit").isNull()
    )
    reject_reason = F.when(F.col("metric").isNull(), "not_found").when(
        is_malformed, "bad_request"
    )
    return parsed_df.select(
        "request_id",
        "requested_at",
        "metric",
        "day",
        "limit",
        reject_reason.alias("refusal"),
    )


def build_responses(
    requests: DataFrame, versions: Views, counter_log: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per request and entry; a request with no entries gets one row with the reason in `status`.

    Each requested day is ranked once, and in full only for large or negative limits. Requests are then joined on
    the positions they need, so the cost scales with response size rather than requests times items.
    """
    validated_df = validate_requests(requests)
    entries_df = _ranked_entries(
        validated_df.filter(F.col("refusal").isNull()), versions, counter_log, now
    )
    chart_sizes_df = entries_df.groupBy(*CHART_KEY).agg(F.count("*").alias("size"))

    chart_size = F.coalesce("size", F.lit(0))
    limit = F.col("limit")
    response_size = (
        F.when(F.col("refusal").isNotNull(), 0)
        .when(F.col("metric") != QUANTITY.name, chart_size)
        .when(limit < 0, chart_size + limit)
        .otherwise(F.least(chart_size, limit))
    )
    positions_df = ordered.explode_positions(
        lookup(validated_df, chart_sizes_df, CHART_KEY, ["request_id"], "left"),
        response_size,
        ["request_id"],
    )
    status = F.coalesce(
        "refusal", F.when(F.col("position") == 0, "empty").otherwise("ok")
    )
    responses_df = lookup(
        positions_df,
        entries_df,
        [*CHART_KEY, "position"],
        ["request_id"],
        "left",
        F.octet_length("label"),
    )
    return responses_df.select(
        "request_id",
        status.alias("status"),
        F.col("position").cast("int"),
        "label",
        "value",
    )


def _ranked_entries(
    valid_requests: DataFrame, versions: Views, counter_log: DataFrame, now: datetime
) -> DataFrame:
    """Return `(metric, day, position, label, value)` with enough entries per chart to serve the valid requests."""
    is_quantity = F.col("metric") == QUANTITY.name
    is_small_limit = F.col("limit").between(
        0, ordered.get_window_group_limit_threshold(valid_requests.sparkSession) - 1
    )
    limits_df = valid_requests.filter(is_quantity).select(
        F.when(~is_small_limit, F.col("day")).alias("day"), "limit"
    )
    metrics, (full_ranking_days, max_small_limit) = run_concurrently(
        valid_requests.sparkSession,
        lambda: DailyMetrics.for_table(versions, counter_log, valid_requests, now),
        limits_df.agg(
            collect_days_up_to_limit(), F.max(F.when(is_small_limit, F.col("limit")))
        ).first,
    )
    merged_df = metrics.merged()
    needs_full_ranking = ~is_quantity | day_filter(full_ranking_days)
    top_n_df = ordered.top_n_per_group(
        merged_df.filter(~needs_full_ranking),
        CHART_KEY,
        serving_order(),
        max_small_limit or 0,
    )
    entries_df = top_n_df.unionByName(
        ordered.with_row_number(
            merged_df.filter(needs_full_ranking), CHART_KEY, serving_order()
        )
    )
    return materialize(
        entries_df.select(
            *CHART_KEY, "position", "label", F.col("value").cast("double")
        ),
        "entries",
    )


def revenue_as_served(
    requests: DataFrame,
    versions: DataFrame,
    counter_log: DataFrame,
    categories: Sequence[str] = MENU_CATEGORIES,
) -> DataFrame:
    """Return point-in-time revenue for each request, using rows written at or before the request time.

    This as-of join unions requests and writes into one timeline per day and category, then forward-fills the
    latest version and counter state. That avoids joining each request to every write of a hot counter key.
    """
    is_on_menu = F.col("category").isin(list(categories))
    valid_requests_df = (
        validate_requests(requests.filter(F.col("route") == REVENUE.route))
        .filter(F.col("refusal").isNull())
        .select("request_id", "day", F.col("requested_at").alias("at"))
    )
    off_menu_df = (
        versions.filter(~is_on_menu)
        .groupBy("day", "category")
        .agg(F.min("updated_at").alias("known_from"))
    )
    revenue_log_df = (
        counter_log.filter(F.col("metric") == REVENUE.name)
        .withColumnRenamed("dim", "category")
        .filter(is_on_menu)
    )
    # Writes with the same timestamp cannot be split across range partitions, so keep only the one visible to readers.
    published_df = get_latest_records(
        versions, ["day", "category", "updated_at"], ["run_id"]
    )
    counter_states_df = get_latest_records(
        revenue_log_df, ["day", "category", "written_at"], ["batch_id"]
    )
    version = F.struct("updated_at", "run_id", "revenue").alias("version")
    counter = F.struct("batch_id", "value", "expires_at").alias("counter")
    timeline_df = union_all(
        [
            valid_requests_df.withColumn(
                "category", F.explode(F.lit(list(categories)))
            ),
            valid_requests_df.join(off_menu_df, "day")
            .filter(F.col("known_from") <= F.col("at"))
            .drop("known_from"),
            published_df.select(
                "day", "category", F.col("updated_at").alias("at"), version
            ),
            counter_states_df.select(
                "day", "category", F.col("written_at").alias("at"), counter
            ),
        ]
    )
    writes_first_order = [F.asc("at"), F.asc_nulls_first("request_id")]
    fill_cols = {"seen_version": F.col("version"), "seen_counter": F.col("counter")}
    as_of_df = ordered.with_preceding_max(
        timeline_df, ["day", "category"], writes_first_order, fill_cols
    )

    is_live = counters.is_live_at(F.col("seen_counter.expires_at"), F.col("at"))
    batch_revenue = F.coalesce("seen_version.revenue", F.lit(0.0))
    speed_revenue = F.coalesce(F.when(is_live, F.col("seen_counter.value")), F.lit(0))
    return as_of_df.filter(F.col("request_id").isNotNull()).select(
        "request_id",
        "category",
        batch_revenue.alias("batch_revenue"),
        speed_revenue.alias("speed_revenue"),
        (batch_revenue + speed_revenue).alias("revenue"),
    )
