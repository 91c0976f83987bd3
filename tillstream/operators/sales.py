"""Sales reports over valid orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.functions.clock import DAYS_PER_WEEK, week_start
from tillstream.operators import ordered
from tillstream.operators.skew import lookup
from tillstream.schema import TOP_ITEMS
from tillstream.workspace import materialize


def fractional_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders with decimal values into exact revenue, quantity and order count per day and category."""
    return orders.groupBy("day", "category").agg(
        F.sum(F.col("quantity") * F.col("unit_price"))
        .cast("decimal(38,4)")
        .alias("revenue"),
        F.sum(F.col("quantity").cast("decimal(38,2)")).alias("quantity"),
        F.count("order_id").alias("orders"),
    )


def sales_rollup(orders: DataFrame) -> DataFrame:
    """Roll up revenue, quantity, orders and exact distinct buyers by day, week, month and all time.

    A null category is the total across categories. A distinct count would shuffle every purchase once for each
    of the eight grouping sets, so only a user's first purchase in each period is counted instead. These counts
    are additive, so only the daily totals fan out. Pre-aggregation limits the window input to one row per user,
    day and category.
    """
    day = F.col("day")
    purchases_df = orders.groupBy("day", "category", "user_id").agg(
        F.sum("amount").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count("order_id").alias("orders"),
    )
    lagged_df = purchases_df.withColumns(
        {
            "previous": F.lag(day).over(Window.partitionBy("user_id").orderBy(day)),
            "previous_in_category": F.lag(day).over(
                Window.partitionBy("user_id", "category").orderBy(day)
            ),
        }
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("revenue", "quantity", "orders")]

    def build_partial_agg(
        grain: str, start: Column, category: Column, previous_purchase_day: Column
    ) -> Column:
        buyer_count = F.count(
            F.when(
                previous_purchase_day.isNull() | (previous_purchase_day < start),
                F.col("user_id"),
            )
        )
        group_cols = [
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            category.alias("category"),
        ]
        return F.struct(*group_cols, *sum_exprs, buyer_count.alias("buyers"))

    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    category_scopes = [
        (F.col("category"), F.col("previous_in_category")),
        (F.lit(None).cast("string"), F.col("previous")),
    ]
    partial_aggs = [
        build_partial_agg(grain, start, *scope)
        for grain, start in period_starts.items()
        for scope in category_scopes
    ]
    daily_df = (
        lagged_df.groupBy("day", "category")
        .agg(F.array(*partial_aggs).alias("shares"))
        .select(F.inline("shares"))
    )
    return cast_amounts_to_long(
        daily_df.groupBy("grain", "period_start", "category").agg(
            *sum_exprs, F.sum("buyers").alias("buyers")
        )
    )


def daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue per category with its 7-day rolling mean, week-over-week growth and month-to-date total.

    The window frames are ranges of calendar days, so a day without orders counts as 0 and needs no row.
    """
    daily_df = orders.groupBy("day", "category").agg(F.sum("amount").alias("revenue"))
    date_window = Window.partitionBy("category").orderBy(F.unix_date("day"))
    month_window = Window.partitionBy("category", F.trunc("day", "month")).orderBy(
        "day"
    )
    revenue_sum = F.sum("revenue")
    week_ago_revenue = F.coalesce(
        revenue_sum.over(date_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)),
        F.lit(0),
    )
    trend_df = daily_df.select(
        "*",
        (
            revenue_sum.over(date_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
            / float(DAYS_PER_WEEK)
        ).alias("mean_7d"),
        week_ago_revenue.alias("week_before"),
        F.try_divide(
            F.col("revenue") - week_ago_revenue, week_ago_revenue.cast("double")
        ).alias("growth"),
        revenue_sum.over(month_window).alias("month_to_date"),
    )
    return cast_amounts_to_long(trend_df)


def weekly_best_sellers(orders: DataFrame, limit: int = TOP_ITEMS) -> DataFrame:
    """Return each week's best sellers per category, with their position in the previous week's full ranking.

    The previous position is one plus the number of higher-ranked items, which avoids a full sort.
    """
    group_keys = ["week_start", "category"]
    weekly_groups = orders.groupBy(
        week_start(F.col("day")).alias("week_start"), "category", "item_id"
    )
    totals_df = materialize(
        weekly_groups.agg(F.sum("quantity").alias("quantity")), "weekly-items"
    )
    top_items_df = ordered.top_n_per_group(
        totals_df, group_keys, [F.desc("quantity"), F.asc("item_id")], limit
    )

    # Bitwise NOT reverses the sort order of quantities and, unlike negation, cannot overflow.
    sort_key = F.struct(F.bitwise_not("quantity"), "item_id")
    previous_week_df = totals_df.withColumns(
        {"week_start": F.date_add("week_start", DAYS_PER_WEEK), "standing": sort_key}
    )
    returning_items_df = materialize(
        previous_week_df.join(top_items_df, [*group_keys, "item_id"], "left_semi"),
        "returning",
    )
    sort_keys_df = previous_week_df.select(
        *group_keys, F.col("standing").alias("rival")
    )
    previous_ranks_df = (
        lookup(
            sort_keys_df,
            returning_items_df,
            group_keys,
            ["rival"],
            payload=F.octet_length("category") + 2 * F.octet_length("item_id"),
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*group_keys, "item_id")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    result_df = top_items_df.join(previous_ranks_df, [*group_keys, "item_id"], "left")
    return result_df.select(
        *group_keys, "position", "item_id", "quantity", "previous_position"
    )


def revenue_pareto(orders: DataFrame) -> DataFrame:
    """Rank all items by revenue, with cumulative revenue and cumulative share of the total."""
    item_revenue_df = materialize(
        orders.groupBy("item_id").agg(F.sum("amount").alias("revenue")), "item-revenue"
    )
    running_sum_exprs = {"position": F.lit(1), "cumulative_revenue": F.col("revenue")}
    cumulative_share = F.try_divide(
        "cumulative_revenue",
        item_revenue_df.agg(F.sum("revenue").cast("double")).scalar(),
    )
    ranked_df = ordered.with_running_sums(
        item_revenue_df, [], [F.desc("revenue"), F.asc("item_id")], running_sum_exprs
    )
    return cast_amounts_to_long(
        ranked_df.select(
            "item_id",
            "position",
            "revenue",
            "cumulative_revenue",
            cumulative_share.alias("cumulative_share"),
        )
    )
