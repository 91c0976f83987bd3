"""Data quality checks for the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import quality
from tillstream.sources.tables import read_table, read_valid_orders


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, keeping the first delivery and flagging IDs with conflicting payloads."""
    return quality.deduplicate_orders(read_table(spark, data_dir, "order_events"))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's reported revenue comes from duplicate deliveries."""
    return quality.redelivery_impact(read_valid_orders(spark, data_dir))


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that violate each schema expectation, per arrival day."""
    return quality.field_quality_report(read_table(spark, data_dir, "order_events"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays relative to the flush interval and counter TTL."""
    return quality.lateness_distribution(read_table(spark, data_dir, "order_events"))


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival gaps in the order stream and the bursts that follow them."""
    return quality.find_arrival_gaps(read_table(spark, data_dir, "order_messages"))
