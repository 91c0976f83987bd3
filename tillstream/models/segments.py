"""Customer segmentation by order time of day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.workspace import materialize

# Inclusive hour range of each day part. A till's clock may report hours beyond 23.
DAY_PARTS = {
    "morning_share": (0, 10),
    "midday_share": (11, 13),
    "afternoon_share": (14, 17),
    "evening_share": (18, 99),
}

Centroids = dict[int, tuple[float, ...]]


def day_part_shares(orders: DataFrame) -> DataFrame:
    """Return each user's order count and the share of those orders in each day part."""
    total = F.count("*")
    shares = [
        (F.count_if(F.col("hour").between(*hours)) / total).alias(part)
        for part, hours in DAY_PARTS.items()
    ]
    return (
        orders.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(total.alias("orders"), *shares)
    )


def segment(orders: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return `day_part_shares` with a `segment` from 0 to 3, assigned by k-means with users weighted equally.

    Clusters are initialised from each user's most frequent day part rather than random centroids, which MLlib
    does not support. The result can therefore only improve on that baseline, and segment 0 remains the morning
    segment across runs. Each iteration is one aggregation that returns four rows, and iteration stops once no
    centroid moves further than `tolerance`.
    """
    users = materialize(day_part_shares(orders), "user-shares")
    shares = [F.col(part) for part in DAY_PARTS]
    assignment = (F.array_position(F.array(*shares), F.greatest(*shares)) - 1).cast(
        "int"
    )
    centroids: Centroids = {}
    while True:
        means = users.groupBy(assignment.alias("segment")).avg(*DAY_PARTS).collect()
        previous, centroids = centroids, {
            segment_id: tuple(mean) for segment_id, *mean in means
        }
        if not centroids:
            break
        assignment = _nearest_centroid(centroids)
        if previous and all(
            math.dist(centroids[segment_id], previous[segment_id]) <= tolerance
            for segment_id in centroids
        ):
            break
    return users.withColumn("segment", assignment)


def _nearest_centroid(centroids: Centroids) -> Column:
    def squared_distance(centroid: tuple[float, ...]) -> Column:
        return sum((F.col(part) - mean) ** 2 for part, mean in zip(DAY_PARTS, centroid))

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["segment"]
