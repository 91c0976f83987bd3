"""Order volume reports: hourly counts, weekday profiles, anomalies and peak windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    explode_hours,
    floor_div,
    iso_weekday,
    to_micros,
    utc_date,
)
from tillstream.operators import ordered
from tillstream.operators.frames import sum_or_zero, union_all
from tillstream.operators.orders import with_instant
from tillstream.workspace import materialize

CELLS_PER_WINDOW = 20


def hourly_orders(orders: DataFrame) -> DataFrame:
    """Return `(day, hour, orders)` for all 24 hours of each day with an order in a valid hour, counting every row."""
    counts_df = (
        orders.filter(F.col("hour") < HOURS_PER_DAY).groupBy("day", "hour").count()
    )
    daily_df = counts_df.groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour")
    )
    hourly_df = daily_df.withColumn("hour", explode_hours())
    return hourly_df.select(
        "day",
        "hour",
        F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0)).alias("orders"),
    )


def weekday_profile(orders: DataFrame) -> DataFrame:
    """Return total, mean and peak order counts for each of the week's 168 hours, over days with orders."""
    weekdays_df = orders.sparkSession.range(1, DAYS_PER_WEEK + 1, numPartitions=1)
    week_hours_df = weekdays_df.select(
        F.col("id").cast("int").alias("weekday"), explode_hours().alias("hour")
    )
    observed_df = hourly_orders(orders).withColumn("weekday", iso_weekday(F.col("day")))
    return (
        union_all([observed_df, week_hours_df])
        .groupBy("weekday", "hour")
        .agg(
            F.count("day").alias("open_days"),
            sum_or_zero("orders").alias("orders"),
            F.try_divide(F.sum("orders"), F.count("day")).alias("mean_orders"),
            F.coalesce(F.max("orders"), F.lit(0)).alias("peak_orders"),
        )
    )


def detect_anomalies(
    orders: DataFrame, factor: float = 2, margin: int = 10
) -> DataFrame:
    """Classify each hourly count as `spike`, `dip` or `normal` against the median for its weekday and hour.

    One value must exceed `factor` times the other by more than `margin`, to avoid false alarms at low volume.
    """
    count, baseline = F.col("orders"), F.col("usual")
    weekday_hour_window = Window.partitionBy(iso_weekday(F.col("day")), "hour")
    classification = (
        F.when(count > factor * baseline + margin, "spike")
        .when(baseline > factor * count + margin, "dip")
        .otherwise("normal")
    )
    return (
        hourly_orders(orders)
        .withColumn("usual", F.median(count).over(weekday_hour_window))
        .withColumn("verdict", classification)
    )


def peak_windows(
    events: DataFrame, length: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return each UTC day's busiest window of the given length, among those starting at an order's event time.

    Time is bucketed into cells that evenly divide the length. Cell totals prune most of each day, so only
    orders near candidate cells are shuffled. As the window start slides through a cell, each order adds 1 at
    one window length before its event time and subtracts 1 just after its event time. The order count is a
    running sum of these deltas.
    """
    length_micros = to_micros(length)
    if length_micros <= 0 or length_micros % CELLS_PER_WINDOW:
        raise ValueError(
            f"the window must last a positive multiple of {CELLS_PER_WINDOW} microseconds"
        )
    ts = F.col("at")
    cell = floor_div(ts, length_micros // CELLS_PER_WINDOW).alias("cell")
    day = utc_date(F.timestamp_micros(ts)).alias("day")
    timestamps_df = (
        with_instant(events)
        .dropna(subset="instant")
        .select(F.unix_micros("instant").alias("at"))
    )
    # Materialize the candidate cells so Spark knows their size and broadcasts them only if they are small.
    candidates_df = materialize(
        _candidate_peak_cells(timestamps_df.groupBy(cell, day).count()), "peak-cells"
    )

    boundaries_df = timestamps_df.select(
        F.stack(F.lit(2), ts - length_micros, F.lit(False), ts, F.lit(True)).alias(
            "at", "leaves"
        )
    )
    boundary_counts_df = (
        boundaries_df.select("*", cell)
        .join(candidates_df, "cell")
        .groupBy("cell", "opening", "at", "leaves")
        .count()
    )
    delta = F.when(F.col("leaves"), -F.col("count")).otherwise(F.col("count"))
    running_df = ordered.with_running_sums(
        boundary_counts_df, ["cell"], [F.asc("at"), F.desc("leaves")], {"change": delta}
    )
    # The window start is inclusive, so add back the orders subtracted at that timestamp.
    windows_df = running_df.filter("leaves").withColumn(
        "orders", F.col("opening") + F.col("change") + F.col("count")
    )
    peak = F.max(F.struct("orders", (-ts).alias("earliness")))
    return windows_df.groupBy(day).agg(
        F.timestamp_micros(-peak["earliness"]).alias("window_start"),
        peak["orders"].alias("orders"),
    )


def _candidate_peak_cells(cell_counts_df: DataFrame) -> DataFrame:
    """Given `(cell, day, count)`, return the cells where a daily peak window may start, with their `opening` count.

    `opening` counts the window starting at the cell boundary and is a lower bound for the window starting at
    the cell's first order. Including one more cell gives an upper bound for any window starting in the cell.
    """
    offset, count = F.col("ahead"), F.col("count")
    exploded_df = cell_counts_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(CELLS_PER_WINDOW)))
    )
    cell_day = F.when(offset == 0, F.col("day"))
    bounds_df = exploded_df.groupBy((F.col("cell") - offset).alias("cell")).agg(
        F.sum(F.when(offset < CELLS_PER_WINDOW, count)).alias("opening"),
        F.sum(count).alias("at_most"),
        F.min(cell_day).alias("day"),
        (F.min(cell_day) != F.max(cell_day)).alias("spans_midnight"),
    )
    non_empty_df = bounds_df.dropna(subset="day").withColumn(
        "reached", F.max("opening").over(Window.partitionBy("day"))
    )
    return non_empty_df.filter(
        (F.col("at_most") >= F.col("reached")) | F.col("spans_midnight")
    ).select("cell", "opening")
