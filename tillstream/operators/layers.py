"""Merge the batch and speed layers, and audit the errors caused by summing them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.amounts import cast_amounts_to_long
from tillstream.functions.clock import timestamp_lit
from tillstream.operators import counters, expiry
from tillstream.operators.frames import sum_or_zero, union_all
from tillstream.schema import COUNTER_KEY, COUNTER_TTL, QUANTITY, REVENUE


def add(batch_df: DataFrame, speed_df: DataFrame) -> DataFrame:
    """Merge two `(metric, day, dim, value)` tables into `batch_value`, `speed_value` and their sum `value`."""
    combined_df = union_all(
        [
            batch_df.select(*COUNTER_KEY, F.col("value").alias("batch_value")),
            speed_df.select(*COUNTER_KEY, F.col("value").alias("speed_value")),
        ]
    )
    totals_df = combined_df.groupBy(*COUNTER_KEY).agg(
        *[sum_or_zero(name).alias(name) for name in ("batch_value", "speed_value")]
    )
    return totals_df.withColumn("value", F.try_add("batch_value", "speed_value"))


def audit_layer_errors(
    orders: DataFrame,
    batch_cutoff: datetime,
    now: datetime,
    lifetime: timedelta = COUNTER_TTL,
) -> DataFrame:
    """Return how much summing the layers double-counts and misses at `now`, per revenue and quantity key.

    An order is double-counted if the last batch run included it and its counter is still live. It is missed
    if it arrived after that run and its counter has already expired.
    """
    increments_df = counters.increments(
        orders.filter(F.col("arrival_ts") < timestamp_lit(now)), [REVENUE, QUANTITY]
    )
    value = F.col("value")
    batch_value = F.col("in_batch")
    with_batch_df = increments_df.withColumn(
        "in_batch",
        F.when(F.col("arrival_ts") < timestamp_lit(batch_cutoff), value).otherwise(0),
    )
    is_live = F.col("expires_at") > timestamp_lit(now)
    audit_df = (
        expiry.aggregate_ttl_windows(
            with_batch_df, COUNTER_KEY, ["value", "in_batch"], lifetime
        )
        .groupBy(*COUNTER_KEY)
        .agg(
            F.sum(value).alias("true_value"),
            sum_or_zero(F.when(is_live, batch_value)).alias("double_counted"),
            sum_or_zero(F.when(~is_live, value - batch_value)).alias("missed"),
            (F.sum(batch_value) + sum_or_zero(F.when(is_live, value))).alias(
                "summed_value"
            ),
        )
    )
    return cast_amounts_to_long(audit_df)
