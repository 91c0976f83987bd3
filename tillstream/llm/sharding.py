"""Range-partition records into size-balanced, key-ordered shards, using splitters from a size-weighted sample.

Sample quantiles split the keys into many more ranges than there are shards. Exact sizes are then computed,
oversized ranges are resampled and subdivided, and consecutive ranges are grouped into shards. Ranges are the
unit of parallelism, so even a few very large shards can use the whole cluster.
"""

from __future__ import annotations

from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstream.operators.frames import free_name, literal_array
from tillstream.operators.ordered import range_bucket_index
from tillstream.workspace import ScratchSpace, get_parallelism

_SAMPLES_PER_RANGE = 8
_HASH_VALUES = 1 << 40


def assign_shards(
    df: DataFrame, key: Column, size: Column, n_shards: int, ranges_per_shard: int = 128
) -> DataFrame:
    """Add `shard` and `slot` (a contiguous row index within the shard), both zero-based and in string `key` order.

    Each shard's total `size` is within about `2 / ranges_per_shard` of the mean (relative), or within the size of the
    largest key. Rows with equal keys share a shard, so append an id to the key to let a large group be split. Null
    keys are treated as empty, and sizes that are null or below 1 as 1. With fewer keys than shards, the last shards
    are empty. Empty input returns no rows. Existing `shard` and `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.coalesce(key.cast("string"), F.lit(""))
    size = F.greatest(size.cast("long"), F.lit(1))
    with ScratchSpace(df.sparkSession) as scratch:
        by_key = df.select(key.alias("key"), size.alias("size")).groupBy("key")
        keys_df = scratch.keep(
            by_key.agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "keys"
        )
        splitters, ranges = _split_key_ranges(
            keys_df,
            n_shards,
            max(n_shards * ranges_per_shard, get_parallelism(df.sparkSession)),
        )

    shard_ids, slot_offsets = _assign_ranges_to_shards(
        ranges, len(splitters) + 1, n_shards
    )
    range_col = free_name("range", df)
    row_index = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key, size)) - 1
    )
    shard_cols = {
        "shard": literal_array(shard_ids, "int")[F.col(range_col)],
        "slot": literal_array(slot_offsets, "long")[F.col(range_col)] + row_index,
    }
    return (
        df.withColumn(range_col, range_bucket_index(key, splitters, "string"))
        .withColumns(shard_cols)
        .drop(range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard, each file in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _split_key_ranges(
    keys_df: DataFrame, n_shards: int, n_ranges: int
) -> tuple[list[str], list[Row]]:
    """Return splitters and stats for about `n_ranges` ranges. Only a single key may exceed twice the target size."""
    splitters: list[str] = []
    for attempt in count():
        bucketed_df = keys_df.withColumn(
            "range", range_bucket_index(F.col("key"), splitters, "string")
        )
        agg_exprs = [
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            F.count("*").alias("keys"),
        ]
        ranges = sorted(bucketed_df.groupBy("range").agg(*agg_exprs).collect())
        target_size = _size_to_balance(ranges, n_shards) / n_ranges
        oversized = [
            row.range
            for row in ranges
            if row.size > 2 * target_size and row["keys"] > 1
        ]
        if not oversized:
            return splitters, ranges
        new_splitters = _sample_splitters(
            bucketed_df.filter(F.col("range").isin(oversized)), target_size, attempt
        )
        splitters = sorted({*splitters, *new_splitters})


def _size_to_balance(ranges: list[Row], n_shards: int) -> int:
    """Return the total size, excluding skewed keys that each fill an entire shard."""
    total = sum(row.size for row in ranges)
    single_key_sizes = sorted(
        (row.size for row in ranges if row["keys"] == 1), reverse=True
    )
    for used_shards, size in enumerate(single_key_sizes):
        if size * (n_shards - used_shards) > total:
            total -= size
    return total


def _sample_splitters(keys_df: DataFrame, target_size: float, seed: int) -> list[str]:
    """Sample keys weighted by size, and split each range whenever the estimated running size reaches `target_size`."""
    sample_interval = target_size / _SAMPLES_PER_RANGE
    hash_fraction = (
        F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(_HASH_VALUES)) / _HASH_VALUES
    )
    sample = sorted(
        keys_df.filter(hash_fraction * sample_interval < F.col("size"))
        .select("range", "key", "size")
        .collect()
    )
    splitters = []
    for _, range_sample in groupby(sample, lambda row: row.range):
        running_size = 0.0
        for row in range_sample:
            if row.size >= target_size:
                splitters.append(row.key)
            running_size += max(row.size, sample_interval)
            if running_size >= target_size:
                # Split at the key's lexicographic successor so that the key stays in the current range.
                splitters.append(f"{row.key}\0")
                running_size = 0.0
    return splitters


def _assign_ranges_to_shards(
    ranges: list[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard and first slot. A shard ends when closest to an even share of the remaining size."""
    shard_ids = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    shard = 0
    shard_size = 0
    slot = 0
    remaining_size = sum(row.size for row in ranges)
    for row in ranges:
        if (
            shard_size
            and (2 * shard_size + row.size) * (n_shards - shard) > 2 * remaining_size
        ):
            shard, shard_size, slot, remaining_size = (
                shard + 1,
                0,
                0,
                remaining_size - shard_size,
            )
        shard_ids[row.range], slot_offsets[row.range] = shard, slot
        shard_size = shard_size + row.size
        slot = slot + row.rows
    return shard_ids, slot_offsets
