"""Rankings and running aggregates over groups that may be too large for one task.

A standard window sorts each group in one task. Here rows are first split into range partitions of similar
size, so a large group spans several. The window runs within each partition and is combined with the aggregate
of the group's preceding partitions. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.frames import literal_array
from tillstream.workspace import materialize, get_parallelism

_POSITIONS_PER_ARRAY = 4096


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the threshold below which Spark applies a rank limit in each task before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their 1-based `position`.

    Below the window group limit threshold, each task shuffles only its local top rows. At or above
    the threshold, groups are ranked using range partitioning instead.
    """
    if n >= get_window_group_limit_threshold(df.sparkSession):
        ranked_df = with_row_number(df, keys, order_by)
    else:
        ranked_df = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    return ranked_df.filter(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("int")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based `position` within its group."""
    return with_running_sums(df, keys, order_by, {"position": F.lit(1)})


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each of `exprs` with its running sum within the group, including the current row."""
    return _with_running_aggregates(
        df,
        keys,
        order_by,
        exprs,
        F.sum,
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each of `exprs` with its running maximum within the group, excluding the current row."""
    return _with_running_aggregates(
        df, keys, order_by, exprs, F.max, F.greatest, last_row=-1
    )


def explode_positions(
    df: DataFrame, count: Column, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row for `position` 1 to `count`, or once with position 0 if the count is not positive.

    An equi-join on position can then fetch the top of a ranking without comparing against its other rows.
    Pass columns that identify a row as `spread_by` to distribute a large explode across tasks.
    """
    chunk_starts = F.when(
        count > 0, F.sequence(F.lit(1), count, F.lit(_POSITIONS_PER_ARRAY))
    ).otherwise(F.array(F.lit(0)))
    chunk_start = F.col("_head")
    chunk_end = F.least(
        chunk_start + (_POSITIONS_PER_ARRAY - 1), F.greatest(count, F.lit(0))
    )
    chunks_df = df.withColumn("_head", F.explode(chunk_starts))
    if spread_by:
        chunks_df = chunks_df.repartition(
            get_parallelism(df.sparkSession), *spread_by, "_head"
        )
    return chunks_df.withColumn(
        "position", F.explode(F.sequence(chunk_start, chunk_end))
    ).drop("_head")


def range_bucket_index(value: Column, boundaries: Sequence, value_type: str) -> Column:
    """Count the sorted `boundaries` less than or equal to `value`, using binary search."""
    boundary_array = literal_array(boundaries, value_type)
    steps = literal_array(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance_search(acc: Column, step: Column) -> Column:
        candidate_index = acc["passed"] + step
        index = F.when(
            F.get(boundary_array, candidate_index - 1) <= acc["value"], candidate_index
        ).otherwise(acc["passed"])
        return F.struct(acc["value"].alias("value"), index.alias("passed"))

    return F.aggregate(
        steps, F.struct(value.alias("value"), F.lit(0).alias("passed")), advance_search
    )["passed"]


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    exprs: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    last_row: int = Window.currentRow,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the rows to fix the partition IDs before they are used.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges_df = materialize(partitioned_df.withColumn("_table", F.lit(0)), "ranges")
    group_keys = list(keys) or ["_table"]
    partition_keys = [*group_keys, "_range"]

    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs_df = ranges_df.groupBy(*partition_keys).agg(
        *[aggregate(expr).alias(name) for name, expr in exprs.items()]
    )
    prefix_aggs_df = partial_aggs_df.select(
        *partition_keys,
        F.count("*").over(preceding_window).alias("_ranges_before"),
        F.struct(
            *[aggregate(name).over(preceding_window).alias(name) for name in exprs]
        ).alias("_carried"),
    )
    # Only a partition's first group can start in an earlier one, so this broadcasts at most one row per partition.
    carryover_df = F.broadcast(prefix_aggs_df.filter(F.col("_ranges_before") > 0))

    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    running_cols = {
        name: combine(aggregate(expr).over(local_window), F.col("_carried")[name])
        for name, expr in exprs.items()
    }
    result_df = ranges_df.join(carryover_df, partition_keys, "left").withColumns(
        running_cols
    )
    return result_df.drop("_table", "_range", "_ranges_before", "_carried")
