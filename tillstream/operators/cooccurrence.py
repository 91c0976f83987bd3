"""Exact co-occurrence counts for item pairs when a few baskets are very wide.

A narrow basket has a bounded number of pairs, which are pre-aggregated before the shuffle. Wide baskets are
never exploded into pairs. A pair that occurs in a narrow basket gets its wide basket count from a join. Any
other pair must reach the minimum count in wide baskets alone. These are counted in small matrices (tiles), one
per pair of item blocks, which emit only the pairs that reach the minimum. When only connected components are
needed, a tile emits one row per item instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.workspace import materialize, run_concurrently

MAX_NARROW_BASKET_SIZE = 32
ITEMS_PER_BLOCK = 512
TILES_PER_TASK = 8
SALT_BUCKETS_PER_BASKET = 32

_PAIR_COLUMNS = ("item_a", "item_b", "baskets_a", "baskets_b")
_PAIR_COUNT_SCHEMA = (
    "item_a string, item_b string, baskets_a long, baskets_b long, baskets long"
)
_LINKED_ITEM_SCHEMA = "item_id string, anchor string, links long"


class _Tile(NamedTuple):
    """Wide basket co-occurrence counts for two item blocks. Diagonal tiles count each pair in one cell only."""

    rows: pa.StructArray
    columns: pa.StructArray
    counts: np.ndarray


def frequent_pairs(
    members: DataFrame, items: DataFrame, sizes: DataFrame, min_baskets: int
) -> DataFrame:
    """Return `(item_a, item_b, baskets, baskets_a, baskets_b)` for each pair in at least `min_baskets` baskets.

    `members` is `(basket, item_id)`, `items` is `(item_id, baskets)` and `sizes` is `(basket, size)`.
    """
    narrow_pairs, wide = _narrow_pairs_and_wide_baskets(
        members, items, sizes, min_baskets
    )
    narrow_pairs, wide_pairs = run_concurrently(
        members.sparkSession,
        lambda: materialize(_normalize_pair_order(narrow_pairs), "narrow-pairs"),
        lambda: _normalize_pair_order(
            _map_tiles(
                wide, min_baskets, partial(_tile_pairs, min_baskets), _PAIR_COUNT_SCHEMA
            )
        ),
    )
    return narrow_pairs.unionByName(
        wide_pairs.join(narrow_pairs, ["item_a", "item_b"], "left_anti")
    )


def linked_items(
    members: DataFrame,
    items: DataFrame,
    sizes: DataFrame,
    all_baskets: int,
    min_baskets: int,
    min_lift: int,
) -> DataFrame:
    """Summarise the frequent pairs with a lift of at least `min_lift` as `(item_id, anchor, links)`.

    An item's `links` sum to its degree, and the item-anchor edges form the same connected components as the pairs.
    """

    def is_link(pair_count: Column) -> Column:
        expected = F.col("baskets_a").cast("decimal(19,0)") * F.col("baskets_b")
        return (pair_count >= min_baskets) & (
            pair_count.cast("decimal(19,0)") * all_baskets >= expected * min_lift
        )

    narrow_pairs, wide = _narrow_pairs_and_wide_baskets(
        members, items, sizes, min_baskets
    )
    # Exclude pairs that qualify on wide baskets alone, since the tiles already count them.
    remaining_pairs = narrow_pairs.filter(
        is_link(F.col("baskets")) & ~is_link(F.col("wide"))
    )
    anchor = F.least("item_a", "item_b").alias("anchor")
    narrow_links = remaining_pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item_id"),
        anchor,
        F.lit(1).alias("links"),
    )
    wide_links = _map_tiles(
        wide,
        min_baskets,
        partial(_tile_links, all_baskets, min_baskets, min_lift),
        _LINKED_ITEM_SCHEMA,
    )
    return (
        narrow_links.unionByName(wide_links)
        .groupBy("item_id", "anchor")
        .agg(F.sum("links").alias("links"))
    )


def _narrow_pairs_and_wide_baskets(
    members: DataFrame, items: DataFrame, sizes: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs that occur in a narrow basket, and the members of the wide baskets."""
    eligible = members.join(items.filter(F.col("baskets") >= min_baskets), "item_id")
    wide_baskets = sizes.filter(F.col("size") > MAX_NARROW_BASKET_SIZE)
    wide = materialize(
        eligible.join(wide_baskets, "basket", "left_semi"), "wide-baskets"
    )
    narrow = eligible.join(wide_baskets, "basket", "left_anti")
    return (
        _add_wide_basket_counts(_count_narrow_pairs(narrow), wide).filter(
            F.col("baskets") >= min_baskets
        ),
        wide,
    )


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    is_ordered = F.col("item_a") < F.col("item_b")
    column_swaps = zip(_PAIR_COLUMNS, ("item_b", "item_a", "baskets_b", "baskets_a"))
    normalized = pairs.withColumns(
        {
            name: F.when(is_ordered, F.col(name)).otherwise(F.col(other))
            for name, other in column_swaps
        }
    )
    return normalized.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")


def _count_narrow_pairs(narrow: DataFrame) -> DataFrame:
    """Count the pairs in narrow baskets, with the less frequent item as `item_a`."""
    item_lists = narrow.groupBy("basket").agg(
        F.sort_array(F.collect_list(F.struct("baskets", "item_id"))).alias("items")
    )
    exploded = item_lists.select("items", F.posexplode("items").alias("index", "a"))
    pairs = exploded.select(
        "a",
        F.explode(F.slice("items", F.col("index") + 2, MAX_NARROW_BASKET_SIZE)).alias(
            "b"
        ),
    )
    flattened = pairs.select("a.item_id", "b.item_id", "a.baskets", "b.baskets").toDF(
        *_PAIR_COLUMNS
    )
    return flattened.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _add_wide_basket_counts(pairs: DataFrame, wide: DataFrame) -> DataFrame:
    """Add the wide baskets containing both items to each pair's count, joining on the less frequent item first."""
    members_a = wide.select("basket", F.col("item_id").alias("item_a"))
    members_b = wide.select(
        "basket", F.col("item_id").alias("item_b"), F.lit(True).alias("has_both")
    )
    joined = pairs.join(members_a, "item_a", "left").join(
        members_b, ["basket", "item_b"], "left"
    )
    counts = joined.groupBy(*_PAIR_COLUMNS, "baskets").agg(
        F.count("has_both").alias("wide")
    )
    return counts.select(
        *_PAIR_COLUMNS, (F.col("baskets") + F.col("wide")).alias("baskets"), "wide"
    )


def _map_tiles(
    wide: DataFrame,
    min_baskets: int,
    tile_func: Callable[[_Tile], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to every tile. Only items in at least `min_baskets` wide baskets are included."""
    frequent_items = materialize(
        wide.groupBy("item_id").count().filter(F.col("count") >= min_baskets),
        "regulars",
    )
    num_blocks = max(1, math.ceil(frequent_items.count() / ITEMS_PER_BLOCK))
    slices = (
        wide.join(frequent_items, "item_id", "left_semi")
        .groupBy("basket", F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)))
        .agg(F.collect_list(F.struct("item_id", "baskets")))
    )
    # The output is much larger than the input, so base the task count on tiles rather than input bytes.
    num_tasks = math.ceil(num_blocks * (num_blocks + 1) / 2 / TILES_PER_TASK)
    tiles = _assign_slices_to_tiles(
        slices, min(num_blocks, SALT_BUCKETS_PER_BASKET), num_tasks
    )

    def process_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield tile_func(_count_tile_pairs(batches, on_diagonal=key[0] == key[1]))

    tile_key = ["row_block", "column_block"]
    return (
        tiles.repartition(num_tasks, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(process_tile, schema)
    )


def _assign_slices_to_tiles(
    slices: DataFrame, num_salts: int, num_tasks: int
) -> DataFrame:
    """Self-join `(basket, block, items)` into one row per basket and tile, salted over `num_salts` buckets."""
    row_slices = slices.toDF("basket", "row_block", "rows").withColumn(
        "lane", (F.col("row_block") % num_salts).cast("int")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    column_slices = slices.toDF("basket", "column_block", "columns").withColumn(
        "lane", all_salts
    )
    join_key = ["basket", "lane"]
    joined = row_slices.repartition(num_tasks, *join_key).join(
        column_slices.repartition(num_tasks, *join_key), join_key
    )
    return joined.filter(F.col("row_block") <= F.col("column_block"))


def _count_tile_pairs(batches: Iterator[pa.RecordBatch], on_diagonal: bool) -> _Tile:
    """Accumulate the co-occurrence matrix for two item blocks, one batch of baskets at a time."""
    row_items = column_items = None
    counts = np.zeros((0, 0), np.int64)
    for batch in batches:
        row_items, row_incidence = _build_incidence_matrix(row_items, batch["rows"])
        column_items, column_incidence = (
            (row_items, row_incidence)
            if on_diagonal
            else _build_incidence_matrix(column_items, batch["columns"])
        )
        counts = np.pad(
            counts,
            [
                (0, len(row_items) - counts.shape[0]),
                (0, len(column_items) - counts.shape[1]),
            ],
        )
        counts += (row_incidence.T @ column_incidence).astype(np.int64)
    return _Tile(row_items, column_items, np.triu(counts, 1) if on_diagonal else counts)


def _build_incidence_matrix(
    known_items: pa.StructArray | None, baskets: pa.ListArray
) -> tuple[pa.StructArray, np.ndarray]:
    """Return `known_items` followed by the new items in `baskets`, and the basket-by-item incidence matrix."""
    members = baskets.flatten()
    items = members if known_items is None else pa.concat_arrays([known_items, members])
    codes = items.field("item_id").dictionary_encode().indices.to_numpy()
    incidence = np.zeros((len(baskets), codes.max() + 1))
    incidence[
        np.repeat(np.arange(len(baskets)), baskets.value_lengths()),
        codes[-len(members) :],
    ] = 1
    return items.take(np.unique(codes, return_index=True)[1]), incidence


def _tile_pairs(min_baskets: int, tile: _Tile) -> pa.RecordBatch:
    row_indices, column_indices = np.nonzero(tile.counts >= min_baskets)
    (item_a, baskets_a), (item_b, baskets_b) = (
        tile.rows.take(row_indices).flatten(),
        tile.columns.take(column_indices).flatten(),
    )
    return pa.record_batch(
        [
            item_a,
            item_b,
            baskets_a,
            baskets_b,
            tile.counts[row_indices, column_indices],
        ],
        names=[*_PAIR_COLUMNS, "baskets"],
    )


def _tile_links(
    all_baskets: int, min_baskets: int, min_lift: int, tile: _Tile
) -> pa.RecordBatch:
    """Return each linked item with its degree and the smallest item in its connected component within the tile."""
    exact_dtype = np.int64 if max(min_lift, 1) * all_baskets**2 < 2**63 else object
    item_counts = [
        side.field("baskets").to_numpy().astype(exact_dtype)
        for side in (tile.rows, tile.columns)
    ]
    meets_min_lift = tile.counts.astype(
        exact_dtype
    ) * all_baskets >= min_lift * np.outer(*item_counts)
    adjacency = (tile.counts >= min_baskets) & meets_min_lift

    item_ids = pa.concat_arrays(
        [tile.rows.field("item_id"), tile.columns.field("item_id")]
    )
    sort_order = pc.sort_indices(item_ids).to_numpy()
    labels = np.argsort(sort_order)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        row_labels, column_labels = np.split(labels, [len(tile.rows)])
        edge_labels = np.where(
            adjacency, np.minimum.outer(row_labels, column_labels), len(item_ids)
        )
        labels, previous_labels = (
            np.minimum(
                labels,
                np.concatenate([edge_labels.min(axis=1), edge_labels.min(axis=0)]),
            ),
            labels,
        )
    degrees = np.concatenate([adjacency.sum(axis=1), adjacency.sum(axis=0)])
    return pa.record_batch(
        {
            "item_id": item_ids,
            "anchor": item_ids.take(sort_order[labels]),
            "links": degrees,
        }
    ).filter(degrees > 0)
