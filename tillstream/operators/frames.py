"""General-purpose DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst pushes a filter through a projection by copying the projected expression into it, once per
    reference. It does not do so through a generator, so the values are passed through `inline`.
    """
    computed = df.withColumn(
        "_once", F.struct(*[column.alias(name) for name, column in columns.items()])
    )
    return computed.select(
        *[name for name in df.columns if name not in columns],
        F.inline(F.array("_once")),
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it for each array element."""
    return F.transform(F.array(value), func)[0]


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array that appears in the query plan as a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def free_name(name: str, *dfs: DataFrame) -> str:
    """Prefix `name` with underscores until it no longer collides with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, using partial aggregation before the shuffle.

    Rows with the same key and version must be exact duplicates, and the version must not be null.
    """
    value_columns = [
        name
        for name in df.columns
        if name not in key_columns and name not in version_columns
    ]
    if len(version_columns) == 1:
        # Scalar values let Spark use hash aggregation, whereas a struct would force sort aggregation.
        latest_values = [
            F.max_by(name, version_columns[0]).alias(name)
            for name in (*version_columns, *value_columns)
        ]
        return df.groupBy(*key_columns).agg(*latest_values).select(*df.columns)
    latest_structs = df.groupBy(*key_columns).agg(
        F.max(F.struct(*version_columns, *value_columns)).alias("newest")
    )
    return latest_structs.select(*key_columns, "newest.*").select(*df.columns)


def sum_or_zero(column: Column | str) -> Column:
    """Sum `column`, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
