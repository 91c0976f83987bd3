"""Skew-aware joins that salt hot keys, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import free_name, literal_array, sum_or_zero
from tillstream.workspace import get_parallelism

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 1000
MAX_HOT_KEYS = 1000

# Approximate size of a row with a few numeric columns in a broadcast hash table.
_ROW_BYTES = 96


def fits_broadcast(table: DataFrame, payload: Column | int = 0) -> bool:
    """Return whether `table` is small enough to broadcast. `payload` is the byte size of a row's strings and arrays."""
    return (
        table.agg(sum_or_zero(F.lit(payload).cast("long") + _ROW_BYTES)).first()[0]
        <= BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame, payload: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to `table` if it is small enough. Scans the table once to estimate its size."""
    return F.broadcast(table) if fits_broadcast(table, payload) else table


def find_hot_keys(
    key_counts: DataFrame, key: Sequence[str], count: str = "count"
) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, given one row per key with its `count`.

    Any key dropped by the `MAX_HOT_KEYS` limit accounts for less than 0.1% of the rows.
    """
    candidates = key_counts.filter(F.col(count) >= 2 * ROWS_PER_SALT).select(
        F.xxhash64(*key), count
    )
    parallelism = get_parallelism(key_counts.sparkSession)
    hot_keys = candidates.orderBy(F.desc(count)).limit(MAX_HOT_KEYS).collect()
    return {
        key_hash: min(row_count // ROWS_PER_SALT, parallelism)
        for key_hash, row_count in hot_keys
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys in `rows` by `spread_by` and replicating their matches in `table`.

    If `hot` is not provided, detecting the hot keys costs an extra scan of `rows`.
    """
    if hot is None:
        hot = find_hot_keys(rows.groupBy(*key).count(), key)
    if not hot:
        return rows.join(table, list(key), how)
    key_hash = F.xxhash64(*key)
    salt_col = free_name("salt", rows, table)
    num_salts_by_key = F.map_from_arrays(
        literal_array(hot, "long"), literal_array(hot.values(), "long")
    )
    num_salts = F.when(key_hash.isin(*hot), num_salts_by_key[key_hash]).otherwise(1)
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted.join(replicated, [*key, salt_col], how).drop(salt_col)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    payload: Column | int = 0,
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, and a salted join otherwise."""
    if fits_broadcast(table, payload):
        return rows.join(F.broadcast(table), list(key), how)
    return salted_join(rows, table, key, spread_by, how)
