"""TTL window aggregation for counters that expire a fixed time after their first increment.

A TTL window starts with an arrival; the next window starts with the first arrival at least one TTL later.
This is neither a tumbling window (aligned to the clock) nor a session window (extended by every arrival),
and each boundary depends on the previous one. Even so, no task needs all arrivals of a hot key:

1. Time is split into periods of one TTL, and each period into bands. A timestamp plus one TTL falls in
   the same band of the next period. So a window can only start at a band's first arrival in some period,
   or at an arrival reached from one of those by successive expiries *within that band*.
2. Each (key, band) is scanned independently. Arrivals that cannot start a window are summed into the
   preceding candidate start.
3. The number of rows left for a key depends on how long it was active, not on its volume. A second scan
   over those rows finds the actual window starts.

Both scans stream over sorted Arrow batches and buffer only the rows within the last TTL. The task count
scales with the number of arrivals, so the sort size per task does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.amounts import DECIMAL_PRECISION, EXACT_DECIMAL_TYPE
from tillstream.functions.clock import floor_div, to_micros

BANDS = 512
ROWS_PER_TASK = 500_000

# A band is dense if its row count exceeds both this multiple of the mean and ROWS_PER_TASK.
_DENSE_BAND_THRESHOLD = 8


def aggregate_ttl_windows(
    increments: DataFrame, key: Sequence[str], sums: Sequence[str], lifetime: timedelta
) -> DataFrame:
    """Return `created_at`, `expires_at` and the exact totals of the `sums` columns per key and TTL window.

    `increments` must have a non-null `arrival_ts` and key. A total is null if any of its integer inputs is null,
    or if it overflows `EXACT_DECIMAL_TYPE`. `increments` is scanned once up front to choose the task count.
    """
    span = to_micros(lifetime)
    if span <= 0:
        raise ValueError("a counter's lifetime must be positive")
    amounts = [F.col(name).cast(EXACT_DECIMAL_TYPE) for name in sums]
    arrivals = increments.select(
        *key, F.unix_micros("arrival_ts").alias("at"), *amounts
    )
    banded = arrivals.withColumn(
        "band", floor_div(F.pmod("at", F.lit(span)) * BANDS, span)
    )
    band_counts = dict(banded.groupBy("band").count().collect())
    total_rows = sum(band_counts.values())
    tasks = max(
        total_rows // ROWS_PER_TASK + 1,
        min(len(band_counts), increments.sparkSession.sparkContext.defaultParallelism),
    )
    if dense_bands := [
        band
        for band, row_count in band_counts.items()
        if row_count > max(ROWS_PER_TASK, _DENSE_BAND_THRESHOLD * total_rows / BANDS)
    ]:
        banded = _merge_timestamp_ties(banded, F.col("band").isin(dense_bands), sums)
    candidate_starts = _scan(
        banded, [*key, "band"], sums, span, tasks, every_period=True
    ).drop("band")
    return _scan(candidate_starts, key, sums, span, tasks, every_period=False).select(
        *key,
        F.timestamp_micros("at").alias("created_at"),
        F.timestamp_micros(F.col("at") + span).alias("expires_at"),
        *sums,
    )


def _merge_timestamp_ties(
    rows: DataFrame, condition: Column, sums: Sequence[str]
) -> DataFrame:
    """Pre-aggregate rows matching `condition` that differ only in `sums`, as after a bulk load with one timestamp.

    Elsewhere nearly every timestamp is unique, so aggregating would buffer a task's entire input for no benefit.
    """
    totals = [
        F.when(F.every(F.col(name).isNotNull()), F.try_sum(name)).alias(name)
        for name in sums
    ]
    merged = rows.filter(condition).groupBy(*rows.drop(*sums).columns).agg(*totals)
    return rows.filter(~condition).unionByName(merged)


def _scan(
    rows: DataFrame,
    group: Sequence[str],
    sums: Sequence[str],
    span: int,
    tasks: int,
    every_period: bool,
) -> DataFrame:
    """Keep each group's candidate window starts, and sum all other rows into the preceding candidate."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*buffered, batch])
            timestamps = combined["at"].to_numpy()
            is_new_group = _change_mask(combined, group)
            is_known_start = is_new_group | (
                np.arange(len(combined)) < len(combined) - len(batch)
            )
            if every_period:
                is_known_start[1:] |= np.diff(timestamps // span) != 0
            # Build one monotonic timeline across groups by treating each group boundary as a gap of one TTL.
            timeline = np.cumsum(
                np.where(
                    is_new_group, span, np.minimum(np.diff(timestamps, prepend=0), span)
                )
            )
            starts = _reachable_indices(
                is_known_start, np.searchsorted(timeline, timeline + span)
            )
            merged = _sum_segments(combined, starts, sums)
            num_closed = int(
                np.searchsorted(timeline[starts] + span, timeline[-1], side="right")
            )
            yield merged.slice(0, num_closed)
            buffered = [merged.slice(num_closed)]
        yield from buffered

    # Spark sorts on a numeric prefix of the first column, so leading with a hash avoids most string comparisons.
    hashed = rows.repartition(tasks, *group).withColumn("_group", F.xxhash64(*group))
    return (
        hashed.sortWithinPartitions("_group", *group, "at")
        .drop("_group")
        .mapInArrow(aggregate_partition, rows.schema)
    )


def _change_mask(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Flag the rows that differ from the previous row in any of `columns`. The first row is always flagged."""
    column_masks = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in columns
    ]
    return np.concatenate([[True], np.any(column_masks, axis=0)])


def _reachable_indices(seed_mask: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the indices of the rows in `seed_mask` and of all rows reachable from them via `successors`."""
    visited = np.append(seed_mask, True)
    frontier = np.flatnonzero(seed_mask)
    while frontier.size:
        next_indices = successors[frontier]
        frontier = np.unique(next_indices[~visited[next_indices]])
        visited[frontier] = True
    return np.flatnonzero(visited[:-1])


def _sum_segments(
    batch: pa.RecordBatch, starts: np.ndarray, sums: Sequence[str]
) -> pa.RecordBatch:
    """Split `batch` at `starts` and return each segment's first row, with the segment totals in the `sums` columns."""
    columns = dict(zip(batch.schema.names, batch.take(starts).columns))
    wide_type = pa.decimal256(2 * DECIMAL_PRECISION, 0)
    sum_options = pc.ScalarAggregateOptions(skip_nulls=False)
    segment_ids = np.repeat(starts, np.diff(starts, append=len(batch)))
    segments = pa.table(
        {"_start": segment_ids, **{name: batch[name].cast(wide_type) for name in sums}}
    )
    totals = segments.group_by("_start", use_threads=False).aggregate(
        [(name, "sum", sum_options) for name in sums]
    )
    sort_order = pc.sort_indices(totals["_start"])
    for name in sums:
        total = totals[f"{name}_sum"].take(sort_order).combine_chunks()
        in_range = pc.less(
            pc.abs(total), pa.scalar(Decimal(10**DECIMAL_PRECISION), wide_type)
        )
        columns[name] = pc.if_else(in_range, total, pa.scalar(None, wide_type)).cast(
            batch[name].type
        )
    return pa.RecordBatch.from_pydict(columns, schema=batch.schema)
