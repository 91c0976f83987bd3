"""Forecasting, recommendation and segmentation models trained on the order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.models import forecasts, returns, segments, suggestions
from tillstream.models.period import Period
from tillstream.plans.timeline import HISTORY
from tillstream.sources.tables import read_valid_orders


def forecast_hourly_orders(
    spark: SparkSession, data_dir: str, history: Period = HISTORY
) -> DataFrame:
    """Return predicted and actual hourly order counts for the week after `history`, for staffing."""
    return forecasts.hourly_orders(
        read_valid_orders(spark, data_dir), history, history.following()
    )


def forecast_item_demand(
    spark: SparkSession, data_dir: str, history: Period = HISTORY
) -> DataFrame:
    """Return predicted and actual daily units per item for the week after `history`, for purchasing."""
    return forecasts.item_demand(
        read_valid_orders(spark, data_dir), history, history.following()
    )


def recommend_items(
    spark: SparkSession, data_dir: str, history: Period = HISTORY
) -> DataFrame:
    """Recommend five items to each user that they did not order during `history`."""
    return suggestions.suggest(read_valid_orders(spark, data_dir), history)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four segments based on the times of day at which they order."""
    return segments.segment(read_valid_orders(spark, data_dir))


def predict_user_return(
    spark: SparkSession, data_dir: str, history: Period = HISTORY
) -> DataFrame:
    """Predict the probability that each user in `history` orders the following week, alongside the actual outcome."""
    return returns.predict_return_probability(
        read_valid_orders(spark, data_dir), history
    )
