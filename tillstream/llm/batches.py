"""Helpers for processing batches of texts as flat NumPy arrays inside a Spark task.

Groups of values are stored contiguously in one array. Their offsets, `bounds`, have one more entry than there are
groups, and group `g` is `values[bounds[g]:bounds[g + 1]]`.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20

BatchFunction = Callable[..., pa.Array]
Columns = tuple[pa.Array, ...]


def batch_udf(
    func_factory: Callable[[], BatchFunction],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes batches of about `batch_bytes`, measured on its first argument.

    `func_factory` runs once per task and returns the function applied to each batch. An oversized value gets its own
    batch. Spark broadcasts everything `func_factory` captures, so its closure must be bounded in size.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batch_func = func_factory()
        for columns in split_batches(
            (batch if isinstance(batch, tuple) else (batch,) for batch in batches),
            batch_bytes,
        ):
            yield batch_func(*columns)
        del batch_func
        gc.collect()
        _release_memory()

    # Mark as nondeterministic, or Catalyst would copy the UDF into a filter on its result and evaluate it twice.
    return F.arrow_udf(run, return_type).asNondeterministic()


def split_batches(
    batches: Iterable[Columns], batch_bytes: int = BATCH_BYTES
) -> Iterator[Columns]:
    """Halve batches of equal-length columns until the first column fits in `batch_bytes` or has a single value."""
    for columns in batches:
        yield from _split_recursively(columns, batch_bytes)
        _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _split_recursively(columns: Columns, batch_bytes: int) -> Iterator[Columns]:
    midpoint = len(columns[0]) // 2
    if midpoint and columns[0].nbytes > batch_bytes:
        yield from _split_recursively(
            tuple(column[:midpoint] for column in columns), batch_bytes
        )
        yield from _split_recursively(
            tuple(column[midpoint:] for column in columns), batch_bytes
        )
    else:
        yield columns


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = binary_texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from the bytes in `data` and the offsets in `bounds`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


class Words(NamedTuple):
    """Words delimited by ASCII whitespace: their strings, start and end byte offsets, and per-text bounds."""

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split texts into words."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        from_byte_buffer(data[in_word], sizes_to_bounds(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, bounds),
    )


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert group sizes to group offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def remaining_in_group(bounds: np.ndarray) -> np.ndarray:
    """Count the values from each position to the end of its group, inclusive."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def reduce_groups(
    values: np.ndarray, bounds: np.ndarray, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Aggregate each group's values with `reducer`. Empty groups return 0."""
    aggregates = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.diff(bounds) > 0
    aggregates[non_empty] = reducer.reduceat(values, bounds[:-1][non_empty])
    return aggregates


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals per group. Input must be sorted by start; groups must not overlap."""
    max_ends = np.maximum.accumulate(ends)
    is_start = is_run_start(group_ids)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)], group_ids[is_start]


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists_from_bounds(
    values: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and group offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def lists_from_group_indices(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build an array of `num_groups` lists from values that are sorted by `group_ids`."""
    return lists_from_bounds(
        values, np.searchsorted(group_ids, np.arange(num_groups + 1))
    )
