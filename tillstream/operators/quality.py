"""Data quality checks for the order feed: duplicates, invalid fields, late events and arrival gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.functions.clock import (
    to_micros,
    micros_between,
    period_number,
    utc_date,
)
from tillstream.operators import ordered, orders
from tillstream.schema import (
    COUNTER_TTL,
    FLUSH_INTERVAL,
    MENU_CATEGORIES,
    ORDER_EVENT_SCHEMA,
    ORDER_FIELDS,
)
from tillstream.workspace import materialize

# Deliveries with the same arrival time are sorted by these columns, ascending.
_TIE_BREAK_COLUMNS = (
    "event_time",
    "user_id",
    "item_id",
    "category",
    "quantity",
    "unit_price",
)

# Inclusive upper bound of each lateness band.
LATENESS_BANDS = {"minute": FLUSH_INTERVAL, "two_hours": COUNTER_TTL, "day": clock.DAY}


def deduplicate_orders(events: DataFrame) -> DataFrame:
    """Return the first delivery of each order ID, with its number of `copies` and a `conflicting` flag.

    Rows with a null ID cannot be deduplicated, so they are all kept and skip the shuffle.
    """
    nulls_last_keys = [
        expr
        for name in _TIE_BREAK_COLUMNS
        for expr in (F.col(name).isNull(), F.col(name))
    ]
    payload = F.struct(*_TIE_BREAK_COLUMNS)
    grouped_df = (
        events.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min(F.struct("arrival_ts", *nulls_last_keys)).alias("first"),
            F.count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
    )
    deduplicated_df = grouped_df.withColumns(
        {name: F.col("first")[name] for name in ("arrival_ts", *_TIE_BREAK_COLUMNS)}
    )
    null_id_df = events.filter(F.col("order_id").isNull()).withColumns(
        {"copies": F.lit(1), "conflicting": F.lit(False)}
    )
    columns = [*ORDER_EVENT_SCHEMA.names, "copies", "conflicting"]
    return deduplicated_df.select(*columns).unionByName(null_id_df.select(*columns))


def redelivery_impact(valid_orders: DataFrame) -> DataFrame:
    """Compare revenue before and after removing exact duplicates, per day and category."""
    copy_counts_df = valid_orders.groupBy(*ORDER_FIELDS, "day", "amount").agg(
        F.count("*").alias("copies")
    )
    distinct_count = F.when(F.col("order_id").isNull(), F.col("copies")).otherwise(1)
    totals_df = copy_counts_df.groupBy("day", "category").agg(
        F.sum("copies").alias("deliveries"),
        F.sum(distinct_count).alias("distinct_orders"),
        F.sum(F.col("copies") * F.col("amount")).alias("reported_revenue"),
        F.sum(distinct_count * F.col("amount")).alias("clean_revenue"),
    )
    duplicate_revenue = F.col("reported_revenue") - F.col("clean_revenue")
    return cast_amounts_to_long(
        totals_df.withColumn(
            "inflation", F.try_divide(duplicate_revenue.cast("double"), "clean_revenue")
        )
    )


def field_expectations() -> dict[str, Column]:
    """Return the validation predicate for each order field."""
    event_time = F.col("event_time")
    return {
        "order_id": F.col("order_id").rlike(r"\Ao-[0-9a-f]{12}\z"),
        "user_id": F.col("user_id").rlike(r"\Au-[0-9]+\z"),
        "item_id": F.col("item_id").rlike(r"\Ai-[0-9]+\z"),
        "category": F.col("category").isin(*MENU_CATEGORIES),
        "quantity": F.col("quantity").between(1, 3),
        "unit_price": F.col("unit_price") > 0,
        "event_time": clock.event_day(event_time).isNotNull()
        & (clock.event_hour(event_time) < clock.HOURS_PER_DAY),
    }


def field_quality_report(events: DataFrame) -> DataFrame:
    """Count null values and failed expectations per arrival day and field."""
    field_stats = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            (F.count(name) - F.count_if(expectation)).alias("unexpected_count"),
        )
        for name, expectation in field_expectations().items()
    ]
    daily_df = events.groupBy(utc_date(F.col("arrival_ts")).alias("arrival_day")).agg(
        F.array(*field_stats).alias("tallies")
    )
    return daily_df.select("arrival_day", F.inline("tallies"))


def with_delay(events: DataFrame) -> DataFrame:
    """Add `instant`, `arrival_day` and `delay`, the microseconds from event time to broker arrival."""
    arrival_ts = F.col("arrival_ts")
    return orders.with_instant(events).withColumns(
        {
            "arrival_day": utc_date(arrival_ts),
            "delay": micros_between(F.col("instant"), arrival_ts),
        }
    )


def lateness_distribution(events: DataFrame) -> DataFrame:
    """Count orders per arrival day and lateness band, and how many of them have a different UTC event date."""
    delay = F.col("delay")
    band = F.when(delay.isNull(), "unknown").when(delay < 0, "early")
    for name, upper_bound in LATENESS_BANDS.items():
        band = band.when(delay <= to_micros(upper_bound), name)
    return (
        with_delay(events)
        .groupBy("arrival_day", band.otherwise("later").alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(utc_date(F.col("instant")) != F.col("arrival_day")).alias(
                "other_day_count"
            ),
            F.max(delay).alias("max_delay_micros"),
        )
    )


def find_arrival_gaps(
    messages: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=10),
    burst_duration: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Find arrival gaps longer than `gap_threshold` and count the messages within `burst_duration` after each.

    Such a gap cannot fit inside a period of length `gap_threshold`, so only each period's first and last
    arrivals need to be sorted.
    """
    arrival_ts = F.col("arrival_ts")
    gap_end = F.col("gap_end")
    periods_df = messages.groupBy(
        period_number(arrival_ts, gap_threshold).alias("period")
    ).agg(F.min(arrival_ts).alias("gap_end"), F.max(arrival_ts).alias("last"))
    gap_micros = micros_between(F.col("gap_start"), gap_end)
    candidates_df = ordered.with_preceding_max(
        periods_df, [], [F.asc("period")], {"gap_start": F.col("last")}
    )
    gaps_df = candidates_df.filter(gap_micros > to_micros(gap_threshold)).select(
        "gap_start", "gap_end"
    )
    first_slot = period_number(gap_end, burst_duration)
    # Materialize the gaps so Spark knows their size and broadcasts them only if the table is small.
    gap_slots_df = materialize(
        gaps_df.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1))),
        "pauses",
    )
    return (
        messages.select(
            "arrival_ts", period_number(arrival_ts, burst_duration).alias("slot")
        )
        .join(gap_slots_df, "slot")
        .filter(
            (arrival_ts >= gap_end)
            & (arrival_ts < clock.add_duration(gap_end, burst_duration))
        )
        .groupBy(
            "gap_start",
            "gap_end",
            clock.floor_div(gap_micros, to_micros(clock.SECOND)).alias("gap_seconds"),
        )
        .agg(F.count("*").alias("burst_messages"))
    )
