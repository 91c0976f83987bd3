"""Repeat-purchase prediction: the probability that each user orders again soon."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAYS_PER_WEEK
from tillstream.models.period import Period
from tillstream.workspace import materialize

# Regularisation strength as an equivalent number of users: it stabilises small fits and has little effect on large ones.
PRIOR_USERS = 2.0


def predict_return_probability(
    orders: DataFrame, history: Period, days_ahead: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return each user in `history` with the `probability` of ordering within `days_ahead`, and whether they `returned`.

    A logistic regression is trained on the history alone: features are computed as of `days_ahead` days before
    its end, and labels come from those final days. Later orders are used only to populate `returned`.
    """
    day = F.col("day")
    user_orders = orders.dropna(subset="user_id").filter(
        history.holds(day) | history.following(days_ahead).holds(day)
    )
    visits = materialize(
        user_orders.groupBy("user_id", "day").agg(F.count("*").alias("orders")),
        "user-days",
    )
    training_set = materialize(
        _build_labeled_features(visits, history.without_last(days_ahead), days_ahead),
        "examples",
    )
    users = _build_labeled_features(visits, history, days_ahead)

    num_examples, num_positives = training_set.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if 0 < num_positives < num_examples:
        assembler = VectorAssembler(
            inputCols=list(_feature_columns(history)), outputCol="features"
        )
        labelled = assembler.transform(training_set).withColumn(
            "label", F.col("returned").cast("double")
        )
        model = LogisticRegression(
            regParam=PRIOR_USERS / num_examples, probabilityCol="odds"
        ).fit(labelled)
        scored = model.transform(assembler.transform(users))
        probability = vector_to_array(F.col("odds"))[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = users
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return scored.select(
        "user_id", "last_day", "returned", F.round(probability, 6).alias("probability")
    )


def _build_labeled_features(
    visits: DataFrame, period: Period, days_ahead: int
) -> DataFrame:
    """Compute each user's features as of the end of `period`, labelled by whether they ordered within `days_ahead`."""
    day = F.col("day")
    day_in_period = F.when(period.holds(day), day)
    users = visits.groupBy("user_id").agg(
        F.min(day_in_period).alias("first_day"),
        F.max(day_in_period).alias("last_day"),
        F.count(day_in_period).alias("active_days"),
        F.count_if(day_in_period > period.last - timedelta(days=DAYS_PER_WEEK)).alias(
            "recent_days"
        ),
        F.sum(F.when(period.holds(day), F.col("orders"))).alias("orders"),
        F.bool_or(period.following(days_ahead).holds(day)).alias("returned"),
    )
    features = _feature_columns(period)
    return (
        users.dropna(subset="last_day")
        .withColumns(features)
        .select("user_id", "last_day", "returned", *features)
    )


def _feature_columns(period: Period) -> dict[str, Column]:
    """Return the feature expressions. Rates, unlike totals, remain comparable with the shorter training period."""
    recency = F.datediff(F.lit(period.last), "last_day")
    tenure = F.datediff(F.lit(period.last), "first_day") + 1
    frequency = F.col("active_days") / (
        F.datediff("last_day", "first_day") + DAYS_PER_WEEK
    )
    return {
        "silence": F.log1p(recency),
        "rhythm": frequency,
        "visits_missed": F.log1p(recency * frequency),
        "recent_visits": F.log1p("recent_days"),
        "order_rate": F.log(F.col("orders") / (tenure + DAYS_PER_WEEK)),
    }
