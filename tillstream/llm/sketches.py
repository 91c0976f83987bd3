"""Bounded-size sketches of all the hashes in a corpus, small enough to broadcast to every task.

A sketch is an array of cells. Each task inserts its own hashes and emits only the cells it updated. Cells are
partitioned into segments by the low bits of their index, and each segment is merged incrementally by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillstream.llm import batches
from tillstream.workspace import get_parallelism

Hasher = Callable[[pa.Array], np.ndarray]
Cells = tuple[np.ndarray, np.ndarray]

_SEGMENT_CELLS = 1 << 22
_MAX_COUNT = np.iinfo(np.uint32).max
# Fibonacci hashing constant (2 ** 64 divided by the golden ratio): odd, with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepeatFilter:
    """Blocked Bloom filter of hashes seen at least twice. Each hash sets one bit per byte of a single 64-bit word."""

    words: np.ndarray

    @classmethod
    def build(
        cls, texts_df: DataFrame, hasher: Hasher, expected_hashes: int, max_bytes: int
    ) -> RepeatFilter:
        """Build seen-once and seen-twice filters from the hashes of a single-column DataFrame and return the latter.

        Both are sized for `expected_hashes` and only materialized per segment. The much sparser seen-twice filter is
        then OR-folded to fit `max_bytes`, which adds false positives but no false negatives.
        """
        size = _floor_power_of_two(expected_hashes)
        folded_size = min(size, _floor_power_of_two(max_bytes // 8))
        n_segments = min(
            folded_size,
            _floor_power_of_two(
                max(get_parallelism(texts_df.sparkSession), size // _SEGMENT_CELLS)
            ),
        )

        def build_partials(text_batches: Iterator[pa.Array]) -> Iterator[Cells]:
            return (_build_local_filters(hasher(batch), size) for batch in text_batches)

        def merge_partials(partials: Iterable[Cells]) -> np.ndarray:
            seen_once, seen_twice = np.zeros((2, size // n_segments), np.uint64)
            for cells, filters in partials:
                local_once, local_twice = filters.reshape(-1, 2).T
                seen_twice[cells] |= local_twice | (seen_once[cells] & local_once)
                seen_once[cells] |= local_once
            # Clear words with a zero byte: they hold only collisions, which would add false positives after folding.
            seen_twice[~seen_twice.view(np.uint8).reshape(-1, 8).all(axis=1)] = 0
            return np.bitwise_or.reduce(
                seen_twice.reshape(-1, folded_size // n_segments)
            )

        return cls(
            _aggregate_sketch(
                texts_df,
                build_partials,
                merge_partials,
                n_segments,
                np.zeros(folded_size, np.uint64),
            )
        )

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be a duplicate. False positives are possible; false negatives are not."""
        masks = _bit_masks(hashes)
        return self.words[_cell_indices(hashes, len(self.words))] & masks == masks


@dataclass(frozen=True)
class FrequencySketch:
    """Single-row count-min sketch for distinguishing frequent hashes from rare ones."""

    counts: np.ndarray

    @classmethod
    def build(
        cls, texts_df: DataFrame, hasher: Hasher, max_bytes: int
    ) -> FrequencySketch:
        """Build a sketch that counts all the hashes of a single-column DataFrame."""
        size = _floor_power_of_two(max_bytes // 4)
        n_segments = min(
            size, _floor_power_of_two(get_parallelism(texts_df.sparkSession))
        )

        def build_partials(text_batches: Iterator[pa.Array]) -> Iterator[Cells]:
            counts = np.zeros(size, np.uint32)
            for batch in text_batches:
                np.add.at(counts, _cell_indices(hasher(batch), size), np.uint32(1))
            cells = np.flatnonzero(counts)
            yield cells, counts[cells]

        def merge_partials(partials: Iterable[Cells]) -> np.ndarray:
            totals = np.zeros(size // n_segments, np.uint64)
            for cells, counts in partials:
                totals[cells] += counts
            return np.minimum(totals, _MAX_COUNT).astype(np.uint32)

        return cls(
            _aggregate_sketch(
                texts_df,
                build_partials,
                merge_partials,
                n_segments,
                np.zeros(size, np.uint32),
            )
        )

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        """Estimate the frequency of each hash. Collisions can cause overcounting."""
        return self.counts[_cell_indices(hashes, len(self.counts))]


def _floor_power_of_two(limit: int) -> int:
    """Return the largest power of two not exceeding `limit`, with a minimum of 1."""
    return 1 << max(limit.bit_length() - 1, 0)


def _cell_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes.view(np.int64) >> 8) & (size - 1)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER
    return (np.uint8(1) << (mixed.view(np.uint8) >> 5)).view(np.uint64)


def _build_local_filters(hashes: np.ndarray, size: int) -> Cells:
    """Return the indices of the filter words that `hashes` map to, with their seen-once and seen-twice bits."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    cells, inverse = np.unique(_cell_indices(unique_hashes, size), return_inverse=True)
    filters = np.zeros((len(cells), 2), np.uint64)
    masks = _bit_masks(unique_hashes)
    np.bitwise_or.at(filters, inverse, np.stack([masks, masks * (counts > 1)], axis=1))
    return cells, filters


def _aggregate_sketch(
    texts_df: DataFrame,
    build_partials: Callable[[Iterator[pa.Array]], Iterator[Cells]],
    merge_partials: Callable[[Iterable[Cells]], np.ndarray],
    n_segments: int,
    sketch: np.ndarray,
) -> np.ndarray:
    """Shuffle partial sketches by segment and merge them into `sketch`. `build_partials` must yield sorted cells."""
    cell_dtype = sketch.dtype

    def map_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, values in build_partials(
            texts
            for (texts,) in batches.split_batches(
                tuple(batch.columns) for batch in record_batches
            )
        ):
            order = np.argsort(
                (cells % n_segments).astype(np.min_scalar_type(n_segments)),
                kind="stable",
            )
            for indices in np.split(
                order, np.flatnonzero(batches.is_run_start(cells[order] % n_segments))
            )[1:]:
                deltas = np.diff(cells[indices] // n_segments, prepend=0).astype(
                    np.uint32
                )
                compressed = {
                    "gaps": [_compress_array(deltas)],
                    "values": [_compress_array(values[indices])],
                }
                yield pa.record_batch(
                    {"segment": cells[indices[:1]] % n_segments, **compressed}
                )

    def reduce_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment, rows in groupby(
            (row for batch in record_batches for row in batch.to_pylist()),
            itemgetter("segment"),
        ):
            partials = (
                (
                    _decompress_array(row["gaps"], np.uint32).cumsum(),
                    _decompress_array(row["values"], cell_dtype),
                )
                for row in rows
            )
            yield pa.record_batch(
                {
                    "segment": [segment],
                    "values": [_compress_array(merge_partials(partials))],
                }
            )

    partials_df = texts_df.mapInArrow(
        map_partition, "segment long, gaps binary, values binary"
    )
    partitioned_df = partials_df.repartition(
        n_segments, "segment"
    ).sortWithinPartitions("segment")
    for segment, values in partitioned_df.mapInArrow(
        reduce_partition, "segment long, values binary"
    ).collect():
        sketch[segment::n_segments] = _decompress_array(values, cell_dtype)
    return sketch


def _compress_array(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _decompress_array(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), dtype)
