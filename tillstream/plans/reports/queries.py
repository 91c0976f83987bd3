"""Business reports on sales, load, users and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import load, orders, sales, users
from tillstream.operators.baskets import Baskets
from tillstream.sources.tables import read_table, read_valid_orders


def decimal_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue per day and category, allowing fractional quantities and prices."""
    return sales.fractional_revenue(
        orders.parse_fractional_orders(read_table(spark, data_dir, "order_messages"))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units, orders and buyers by day, week and month, per category and in total."""
    return sales.sales_rollup(read_valid_orders(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with its 7-day moving average, week-on-week growth and month-to-date total."""
    return sales.daily_revenue_trend(read_valid_orders(spark, data_dir))


def weekly_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's five best sellers per category, with their rank in the previous week."""
    return sales.weekly_best_sellers(read_valid_orders(spark, data_dir))


def item_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by revenue, with their cumulative share of the total."""
    return sales.revenue_pareto(read_valid_orders(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and peak order counts per weekday and hour, for staffing."""
    return load.weekday_profile(read_valid_orders(spark, data_dir))


def peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's busiest 15-minute sliding window."""
    return load.peak_windows(read_table(spark, data_dir, "order_events"))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies by comparing each hour with the baseline for its weekday and hour of day."""
    return load.detect_anomalies(read_valid_orders(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recency, frequency, spend and favourite item."""
    return users.summarize_users(read_valid_orders(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly user cohort that orders again in later weeks."""
    return users.cohort_retention(read_valid_orders(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of items that users order on the same day, with their lift."""
    return Baskets.of(read_valid_orders(spark, data_dir)).pairs()


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size in users' daily baskets, as candidates for product bundles."""
    return Baskets.of(read_valid_orders(spark, data_dir)).frequent_sets()


def item_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of items that are ordered together unusually often."""
    return Baskets.of(read_valid_orders(spark, data_dir)).affinity_groups()
