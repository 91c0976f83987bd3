"""User purchase summaries and cohort retention. Orders without a user ID are excluded.

A shared walk-in account can heavily skew the orders. To limit the skew, every job pre-aggregates by user
*and* a second column before grouping by user alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.functions.clock import DAYS_PER_WEEK, week_start


def summarize_users(orders: DataFrame) -> DataFrame:
    """Return each user's first and last order day, active days, order count, revenue and top item by quantity."""
    subtotals = (
        orders.dropna(subset="user_id")
        .groupingSets(
            [["user_id", "day"], ["user_id", "item_id"]], "user_id", "day", "item_id"
        )
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("amount").alias("revenue"),
            F.sum("quantity").alias("quantity"),
        )
    )
    is_day_subtotal = F.col("day").isNotNull()
    quantity_desc_id_asc = F.struct(F.bitwise_not("quantity"), "item_id")
    users = subtotals.groupBy("user_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("active_days"),
        F.sum(F.when(is_day_subtotal, F.col("orders"))).alias("orders"),
        F.sum(F.when(is_day_subtotal, F.col("revenue"))).alias("revenue"),
        F.min(F.when(~is_day_subtotal, quantity_desc_id_asc))["item_id"].alias(
            "favourite_item"
        ),
    )
    return cast_amounts_to_long(users)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly active users and retention rate per cohort, defined by the week of a user's first order."""
    user_weeks = (
        orders.dropna(subset="user_id")
        .select("user_id", week_start(F.col("day")).alias("week"))
        .distinct()
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_offset = (F.datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    activity = with_cohort.groupBy("cohort_week", week_offset.alias("week_offset")).agg(
        F.count("*").alias("active_users")
    )
    # Every user is active in their first week, so the maximum active count is the cohort size.
    with_cohort_size = activity.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )
