"""Exact substring deduplication of a corpus, using a suffix array built in blocks.

A window is the first `min_bytes` of a suffix, and only suffixes with equal windows need to be compared. Spark
therefore partitions suffixes by their window's anchor, each block is sorted with the difference-cover algorithm,
and adjacent suffixes are compared byte by byte. A suffix whose anchor occurs once is never shuffled, and copies of
a stretch (a run of consecutive windows with the same anchor) are sorted only once. Hashes are used only for
partitioning, so the result is exact.

A hot anchor with too many distinct stretches for one block, as at the edge of a very common passage, is
repartitioned using longer anchors. The longest is the whole window, at which point all copies collapse into one row.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import anchors, batches
from tillstream.llm.difference_cover import find_repeated_starts
from tillstream.llm.documents import join_results, row_key, with_struct_fields
from tillstream.operators.frames import free_name, sum_or_zero
from tillstream.operators.skew import find_hot_keys, lookup, salted_join
from tillstream.workspace import ScratchSpace, get_parallelism

_STRETCH_TEXTS_SCHEMA = "array<struct<anchor: long, start: int, bytes: binary>>"
_RUNS_SCHEMA = "row struct<doc_id: long, text_hash: long>, start int, windows int"
_RESULT_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"
# The number of candidate anchor positions shrinks by this factor each time hot anchors are repartitioned.
_NARROWING = 12
# An anchor is hot when its text exceeds this many blocks.
_CROWD_BLOCKS = 8


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 128 << 10
) -> DataFrame:
    """Add `removed`, the maximal byte ranges covered by duplicates, and `kept`, the remaining UTF-8 bytes of `text`.

    A duplicate is a substring of `min_bytes` that also starts elsewhere, in the same row or another. Occurrences
    may overlap but never span rows, and all are removed, including the first. A duplicated row therefore loses all
    its text, unless it is shorter than `min_bytes`. Null text is treated as empty. `kept` is binary because a range
    may split a character. `block_bytes` does not affect the result. Empty input returns no rows, and the output
    columns overwrite existing columns with the same names.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    texts = docs.select("doc_id", "text")
    choices = min_bytes - min_bytes // 3
    with ScratchSpace(docs.sparkSession) as scratch:
        shared = _find_shared_stretches(texts, min_bytes, choices, scratch)
        extract_udf = batches.batch_udf(
            lambda: partial(_extract_stretches, min_bytes), _STRETCH_TEXTS_SCHEMA
        )
        by_doc = join_results(texts, shared, "inner").select(
            row_key(), extract_udf("text", "stretches").alias("stretches")
        )
        stretches = by_doc.select(
            "row", F.inline("stretches"), F.lit(1).alias("copies")
        )
        unique = _unique_windows(stretches, min_bytes, choices, block_bytes, scratch)
        unique_by_doc = unique.groupBy("row").agg(
            F.collect_list(F.struct("start", "windows")).alias("unique")
        )
        runs_by_doc = scratch.result(
            shared.join(unique_by_doc, "row", "left"), "repeats"
        )

    runs_col = free_name("verdict", docs)
    joined = join_results(
        docs, runs_by_doc.select("row", F.struct("stretches", "unique").alias(runs_col))
    )
    dedup_udf = batches.batch_udf(
        lambda: partial(_remove_duplicate_windows, min_bytes), _RESULT_SCHEMA
    )
    return with_struct_fields(
        joined,
        dedup_udf("text", F.col(runs_col)["stretches"], F.col(runs_col)["unique"]),
    ).drop(runs_col)


def _find_shared_stretches(
    texts: DataFrame, length: int, choices: int, scratch: ScratchSpace
) -> DataFrame:
    """Return, per `row`, the positions of the `stretches` whose anchor occurs more than once. No text is shuffled."""
    stretches_udf = batches.batch_udf(
        lambda: partial(anchors.stretches, length, choices), anchors.STRETCHES_SCHEMA
    )
    with ScratchSpace(texts.sparkSession) as local_scratch:
        by_doc = local_scratch.keep(
            texts.select(row_key(), stretches_udf("text").alias("stretches")), "anchors"
        )
        positions = by_doc.select("row", F.inline("stretches"))
        repeated = local_scratch.keep(
            positions.groupBy("anchor").count().filter(F.col("count") > 1),
            "repeated-anchors",
        )
        shared = salted_join(
            positions,
            repeated,
            ["anchor"],
            ["row"],
            "left_semi",
            find_hot_keys(repeated, ["anchor"]),
        )
        stretches = F.collect_set(F.struct("anchor", "start", "windows")).alias(
            "stretches"
        )
        return scratch.keep(shared.groupBy("row").agg(stretches), "shared-stretches")


def _unique_windows(
    stretches: DataFrame,
    length: int,
    choices: int,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the runs of windows that occur only once. `stretches` must include every stretch of each of its anchors."""
    # The position is only used for stretches with a single copy.
    row = F.struct(
        F.min("row.doc_id").alias("doc_id"), F.min("row.text_hash").alias("text_hash")
    ).alias("row")
    start = F.min("start").alias("start")
    copies = F.sum("copies").alias("copies")
    merged = stretches.groupBy("anchor", "bytes").agg(row, start, copies)
    distinct = scratch.keep(
        merged.withColumn("size", F.octet_length("bytes")), "stretches"
    )
    num_blocks = distinct.agg(sum_or_zero("size")).first()[0] // block_bytes + 1
    anchor_sizes = distinct.groupBy("anchor").agg(F.sum("size").alias("size"))
    hot_anchors = scratch.keep(
        anchor_sizes.filter(F.col("size") > _CROWD_BLOCKS * block_bytes).select(
            "anchor"
        ),
        "crowds",
    )
    if choices == 1 or hot_anchors.isEmpty():
        return _sort_in_blocks(distinct, length, num_blocks)

    non_skewed, skewed = (
        lookup(distinct, hot_anchors, ["anchor"], ["row", "start"], how)
        for how in ("left_anti", "left_semi")
    )
    next_choices = max(choices // _NARROWING, 1)
    split_udf = batches.batch_udf(
        lambda: partial(_recompute_stretches, length, next_choices),
        _STRETCH_TEXTS_SCHEMA,
        block_bytes,
    )
    parts = skewed.select(
        "row",
        "copies",
        F.col("start").alias("origin"),
        split_udf("bytes").alias("parts"),
    )
    exploded = parts.select("row", "copies", "origin", F.inline("parts"))
    rebased = exploded.withColumn("start", F.col("origin") + F.col("start"))
    return _sort_in_blocks(non_skewed, length, num_blocks).union(
        _unique_windows(rebased, length, next_choices, block_bytes, scratch)
    )


def _sort_in_blocks(stretches: DataFrame, length: int, num_blocks: int) -> DataFrame:
    with_block = stretches.select(
        "row",
        "start",
        "bytes",
        "copies",
        F.pmod("anchor", F.lit(num_blocks)).alias("block"),
    )
    partitioned = with_block.repartition(
        get_parallelism(stretches.sparkSession), "block"
    )
    return partitioned.groupBy("block").applyInArrow(
        lambda block: _find_unique_runs(length, block), _RUNS_SCHEMA
    )


def _find_unique_runs(length: int, block: pa.Table) -> pa.Table:
    data, bounds = batches.to_byte_buffer(block["bytes"].combine_chunks())
    is_window = batches.remaining_in_group(bounds) >= length
    is_single_copy = np.repeat(block["copies"].to_numpy() == 1, np.diff(bounds))
    unique = np.flatnonzero(
        is_window & is_single_copy & ~find_repeated_starts(data, is_window, length)
    )
    starts, ends, stretch_idx = batches.merge_intervals(
        unique, unique + 1, np.searchsorted(bounds, unique, "right") - 1
    )
    doc_offsets = (
        block["start"].to_numpy()[stretch_idx] + starts - bounds[stretch_idx]
    ).astype(np.int32)
    return pa.table(
        {
            "row": block["row"].take(stretch_idx),
            "start": doc_offsets,
            "windows": (ends - starts).astype(np.int32),
        }
    )


def _run_byte_bounds(
    run_lists: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each text's window runs in the batch's byte buffer."""
    runs = run_lists.flatten()
    starts = (
        np.repeat(bounds[:-1], run_lists.value_lengths().fill_null(0))
        + runs.field("start").to_numpy()
    )
    return starts, starts + runs.field("windows").to_numpy()


def _extract_stretches(
    length: int, texts: pa.Array, stretches: pa.ListArray
) -> pa.Array:
    data, bounds = batches.to_byte_buffer(texts)
    (starts, ends), positions, content = (
        _run_byte_bounds(stretches, bounds),
        stretches.flatten(),
        data.tobytes(),
    )
    substrings = pa.array(
        [
            content[start : end + length - 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )
    records = batches.records(
        anchor=positions.field("anchor"),
        start=positions.field("start"),
        bytes=substrings,
    )
    return batches.lists_from_bounds(
        records, batches.sizes_to_bounds(stretches.value_lengths().to_numpy())
    )


def _recompute_stretches(length: int, choices: int, texts: pa.Array) -> pa.Array:
    return _extract_stretches(length, texts, anchors.stretches(length, choices, texts))


def _remove_duplicate_windows(
    length: int, texts: pa.Array, shared: pa.ListArray, unique: pa.ListArray
) -> pa.Array:
    """Remove the bytes covered by windows that are in a `shared` run but not in a `unique` run."""
    data, bounds = batches.to_byte_buffer(texts)
    (shared_starts, shared_ends), (unique_starts, unique_ends) = _run_byte_bounds(
        shared, bounds
    ), _run_byte_bounds(unique, bounds)
    run_starts = np.sort(np.concatenate([shared_starts, unique_ends]))
    run_ends = np.sort(np.concatenate([unique_starts, shared_ends]))
    run_starts, run_ends = (
        run_starts[run_starts < run_ends],
        run_ends[run_starts < run_ends],
    )
    starts, ends, text_idx = batches.merge_intervals(
        run_starts,
        run_ends + length - 1,
        np.searchsorted(bounds, run_starts, "right") - 1,
    )

    edges = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
    deduplicated = batches.from_byte_buffer(
        data[keep_mask], bounds - batches.sizes_to_bounds(ends - starts)[span_bounds]
    )
    spans = batches.records(
        start=starts - bounds[text_idx], end=ends - bounds[text_idx]
    )
    return batches.records(
        kept=deduplicated.cast(pa.binary()),
        removed=batches.lists_from_bounds(spans, span_bounds),
    )
