"""Line-level deduplication of boilerplate shared across documents, such as menus, footers and licence notices.

Most lines are unique, so two Bloom filters select candidate duplicates and only those are shuffled. Candidates are
then verified by comparing their text, so a false positive costs time but never removes a line.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import batches
from tillstream.llm.documents import join_results, id_sort_key, row_key, text_or_empty
from tillstream.llm.sketches import RepeatFilter
from tillstream.operators.frames import let, sum_or_zero
from tillstream.operators.skew import broadcast_if_small, lookup
from tillstream.workspace import ScratchSpace


def drop_shared_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove lines that appear in at least `min_docs` documents from `text`, and add `n_lines` and `dropped_lines`.

    Lines are compared after ASCII whitespace trimming and ASCII lowercasing. Lines shorter than `min_chars` after
    normalisation are always kept. `keep_first` also keeps the first occurrence in the document with the lowest id
    (nulls last). `n_lines` is the original line count, and `dropped_lines` holds the zero-based indices of removed
    lines. Null or empty text counts as one empty line and is left unchanged. Rows with the same id and text count
    as one document. `filter_bytes` caps the broadcast size and does not affect the result. Empty input returns no
    rows, and existing output columns are overwritten.
    """
    if min_docs < 2:
        raise ValueError("a shared line is in at least two documents")
    n_lines = (F.regexp_count(text_or_empty(), F.lit("\n")) + 1).cast("long")
    total_lines = docs.agg(sum_or_zero(n_lines)).first()[0]
    seen_twice = RepeatFilter.build(
        docs.select("text"), partial(_line_hashes, min_chars), total_lines, filter_bytes
    )
    candidates_udf = batches.batch_udf(
        lambda: partial(_find_candidate_lines, seen_twice, min_chars),
        "array<struct<line:int,key:string>>",
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        candidates_by_doc = docs.select(
            row_key(), candidates_udf("text").alias("suspects")
        )
        candidates = scratch.keep(
            candidates_by_doc.select("row", F.inline("suspects")), "suspects"
        )
        duplicate_keys = scratch.keep(
            _confirm_duplicates(candidates, min_docs), "shared-lines"
        )
        matches = lookup(
            candidates, duplicate_keys, ["key"], ["row"], payload=F.octet_length("key")
        )
        if keep_first:
            matches = matches.filter(id_sort_key("line") != F.col("first"))
        line_indices = F.sort_array(F.collect_set("line")).alias("dropped_lines")
        lines_to_drop = scratch.result(
            matches.groupBy("row").agg(line_indices), "dropped-lines"
        )

    annotated_docs = join_results(
        docs, broadcast_if_small(lines_to_drop, 4 * F.size("dropped_lines"))
    )
    dropped_indices = F.col("dropped_lines")
    cleaned_text = F.when(dropped_indices.isNull(), F.col("text")).otherwise(
        _remove_lines_at(F.col("text"), dropped_indices)
    )
    empty_array = F.array().cast("array<int>")
    return annotated_docs.withColumns(
        {
            "text": cleaned_text,
            "n_lines": n_lines,
            "dropped_lines": F.coalesce(dropped_indices, empty_array),
        }
    )


def _confirm_duplicates(candidates: DataFrame, min_docs: int) -> DataFrame:
    """Return the line keys found in at least `min_docs` documents, each with its `first` occurrence."""
    first_per_doc = candidates.groupBy("key", "row").agg(F.min("line").alias("line"))
    doc_counts = first_per_doc.groupBy("key").agg(
        F.count("*").alias("docs"), F.min(id_sort_key("line")).alias("first")
    )
    return doc_counts.filter(F.col("docs") >= min_docs).drop("docs")


def _remove_lines_at(text: Column, dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)


def _line_keys(
    min_chars: int, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalised lines of at least `min_chars` characters, with their text indices and line indices."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    bounds = lines.offsets.to_numpy()
    text_indices = batches.group_indices(bounds)[eligible_indices]
    return (
        keys.take(eligible_indices),
        text_indices,
        (eligible_indices - bounds[text_indices]).astype(np.int32),
    )


def _line_hashes(min_chars: int, texts: pa.Array) -> np.ndarray:
    return batches.hash_strings(_line_keys(min_chars, texts)[0])


def _find_candidate_lines(
    seen_twice: RepeatFilter, min_chars: int, texts: pa.Array
) -> pa.Array:
    keys, text_indices, line_indices = _line_keys(min_chars, texts)
    candidate_indices = np.flatnonzero(seen_twice.suspects(batches.hash_strings(keys)))
    lines = batches.records(
        line=line_indices[candidate_indices], key=keys.take(candidate_indices)
    )
    return batches.lists_from_group_indices(
        lines, text_indices[candidate_indices], len(texts)
    )
