"""Demand forecasts for staffing and purchasing.

Both models use seasonal factors estimated by aggregation, so one pass fits them for any number of items.
Each weekday's level is a median, which makes them robust to outliers such as a closure or a one-day spike.
They predict the *median* count rather than the mean, since the median minimises absolute error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import HOURS_PER_DAY, explode_hours, iso_weekday
from tillstream.models.period import Period
from tillstream.operators.frames import sum_or_zero, union_all
from tillstream.workspace import materialize

# Number of historical orders at which a weekday-hour slot gets the same weight as the pooled hourly profile.
HOURLY_PROFILE_PRIOR_ORDERS = 200


def hourly_orders(orders: DataFrame, history: Period, horizon: Period) -> DataFrame:
    """Return `predicted_orders` for every hour of `horizon`, along with the `actual_orders` observed so far.

    The pooled estimate is the weekday's level times the hour's share of daily orders. With more data, the
    prediction shifts from that estimate towards the median for the same weekday and hour.
    """
    day, order_count = F.col("day"), F.col("orders")
    full_period = Period(
        min(history.first, horizon.first), max(history.last, horizon.last)
    )
    time_spine = (
        orders.sparkSession.range(1)
        .select(full_period.each_day().alias("day"))
        .withColumn("hour", explode_hours())
    )
    orders_in_range = orders.filter(
        full_period.holds(day) & (F.col("hour") < HOURS_PER_DAY)
    )
    observed = orders_in_range.select("day", "hour", F.lit(1).alias("orders"))
    series = (
        union_all([observed, time_spine])
        .groupBy("day", "hour")
        .agg(sum_or_zero("orders").alias("orders"))
    )

    def history_only(value: Column) -> Column:
        return F.when(history.holds(day), value)

    hour_window = Window.partitionBy("hour")
    slot_window = Window.partitionBy("hour", iso_weekday(day))
    day_total = history_only(F.col("day_total"))
    level = F.coalesce(
        F.median(day_total).over(slot_window), F.median(day_total).over(hour_window)
    )
    share = F.try_divide(
        F.sum(history_only(order_count)).over(hour_window),
        F.sum(day_total).over(hour_window),
    )
    fitted = series.withColumn(
        "day_total", F.sum(order_count).over(Window.partitionBy("day"))
    ).withColumns(
        {
            "shared": F.coalesce(level * share, F.lit(0.0)),
            "own": F.coalesce(
                F.median(history_only(order_count)).over(slot_window), F.lit(0.0)
            ),
            "weeks": F.count(history_only(order_count)).over(slot_window),
        }
    )
    slot_weight = F.col("shared") * F.col("weeks")
    mean = (
        F.col("own") * slot_weight + F.col("shared") * HOURLY_PROFILE_PRIOR_ORDERS
    ) / (slot_weight + HOURLY_PROFILE_PRIOR_ORDERS)
    poisson_median = F.floor(mean + 1 / 3).cast("double")
    return fitted.filter(horizon.holds(day)).select(
        "day",
        "hour",
        order_count.alias("actual_orders"),
        poisson_median.alias("predicted_orders"),
    )


def item_demand(orders: DataFrame, history: Period, horizon: Period) -> DataFrame:
    """Return `predicted_quantity` and the `actual_quantity` so far for each item in `history` and day of `horizon`.

    Each item's share of orders is assumed constant, and total volume depends on the weekday. Units per order are
    averaged on a log scale so that bulk orders do not dominate; refunds count as zero units.
    """
    day, quantity = F.col("day"), F.col("quantity")
    orders_in_range = orders.filter(history.holds(day) | horizon.holds(day))
    counts = materialize(
        orders_in_range.groupBy("item_id", "day", "quantity").agg(
            F.count("*").alias("orders")
        ),
        "item-days",
    )
    history_counts = counts.filter(history.holds(day))

    log_units = F.sum(
        F.log1p(F.greatest(quantity, F.lit(0))) * F.col("orders")
    ) / F.sum("orders")
    items = history_counts.groupBy("item_id").agg(
        F.sum("orders").alias("orders"), F.expm1(log_units).alias("units")
    )
    # Small enough to broadcast: one row per day of the horizon.
    factors = F.broadcast(_weekday_factors(history_counts, history, horizon))
    actual = counts.groupBy("item_id", "day").agg(
        F.sum(quantity * F.col("orders")).alias("actual_quantity")
    )

    expected_orders = F.col("orders") * F.col("factor")
    # The Poisson median is about 1/6 below the mean, and is 0 when zero orders has a probability of at least 1/2.
    median_orders = F.when(
        expected_orders > math.log(2), expected_orders - 1 / 6
    ).otherwise(0)
    predicted = F.round(median_orders * F.col("units"))
    return (
        items.withColumn("day", horizon.each_day())
        .join(factors, "day")
        .join(actual.filter(horizon.holds(day)), ["item_id", "day"], "left")
        .fillna({"actual_quantity": 0})
        .select(
            "item_id", "day", "actual_quantity", predicted.alias("predicted_quantity")
        )
    )


def _weekday_factors(
    history_counts: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Return, for each day of the horizon, its weekday's median order count as a share of all historical orders."""
    one_row = history_counts.sparkSession.range(1)
    date_spine = one_row.select(history.each_day().alias("day"))
    daily_orders = (
        union_all([history_counts, date_spine])
        .groupBy("day")
        .agg(sum_or_zero("orders").alias("orders"))
    )
    weekday = iso_weekday(F.col("day")).alias("weekday")
    levels = daily_orders.groupBy(weekday).agg(F.median("orders").alias("level"))
    factor = F.coalesce(
        F.try_divide("level", history_counts.agg(F.sum("orders")).scalar()),
        F.lit(1 / history.days),
    )
    horizon_days = one_row.select(horizon.each_day().alias("day")).select(
        "day", weekday
    )
    return horizon_days.join(levels, "weekday", "left").select(
        "day", factor.alias("factor")
    )
