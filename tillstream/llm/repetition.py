"""Quality filters for repetitive text, based on a word-level suffix array of each document.

Suffixes with a common prefix are contiguous in the suffix array, so the longest repeat starting at a word is
its longest common prefix (LCP) with an adjacent suffix. This finds repeats of every length at once, whereas
n-gram counting needs a separate pass for each n.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import batches
from tillstream.llm.documents import WORD_CHARACTER, text_or_empty, with_struct_fields
from tillstream.operators.frames import let

# Characters that are frequent in markup and spam, and rare in prose.
SYMBOL = "[#*$%&|<>]"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_repeats long, longest_repeat long, n_repeat_words long, repeat_chars long,
    repeat_spans array<struct<start: long, end: long>>
"""


def add_quality_metrics(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """Add quality metric columns. A repeat is a sequence of `min_words` or more words that recurs within one text.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their total length in code points.
    - `n_repeats`, `longest_repeat`: number of repeat occurrences not contained in a longer one, and the maximum
      length in words. Occurrences may overlap, and the first occurrence is counted too.
    - `repeat_spans`: union of those occurrences, as end-exclusive code point offsets. `n_repeat_words` and
      `repeat_chars` count the words in these spans and their code points.
    - `n_symbols`: number of markup characters. `n_dup_lines`: number of non-blank lines duplicating an earlier line.

    Null or empty text yields zeros and no spans. Each row is processed independently, regardless of its length or
    how repetitive it is. Empty input returns no rows. Existing columns with the same names are overwritten.
    """
    repeats_udf = batches.batch_udf(
        lambda: partial(_measure_repeats, min_words), _METRICS_SCHEMA, 1 << 20
    )
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    surface_metrics = {
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOL)).cast("long"),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ).cast("long"),
    }
    return with_struct_fields(docs, repeats_udf("text")).withColumns(surface_metrics)


def judge(
    docs: DataFrame,
    min_words: int = 5,
    max_covered: float = 0.2,
    max_repeat_words: int = 100,
) -> DataFrame:
    """Apply `add_quality_metrics`, then add `covered` (the fraction of word characters in repeats) and `kept`.

    `kept` is true unless `covered` exceeds `max_covered` or a repeat is longer than `max_repeat_words` words.
    A text with no words has no repeats and is kept.
    """
    coverage = F.col("repeat_chars") / F.greatest("word_chars", F.lit(1))
    passes_filter = (coverage <= max_covered) & (
        F.col("longest_repeat") <= max_repeat_words
    )
    return add_quality_metrics(docs, min_words).withColumns(
        {"covered": coverage, "kept": passes_filter}
    )


def _measure_repeats(min_words: int, texts: pa.Array) -> pa.Array:
    data, bounds = batches.to_byte_buffer(texts)
    words = batches.split_words(data, bounds)
    doc_idx = batches.group_indices(words.bounds)
    encoded = words.strings.dictionary_encode()
    # Give each text its own range of word ids so that the whole batch can be sorted at once.
    lengths = _longest_repeats(
        doc_idx * len(encoded.dictionary) + encoded.indices.to_numpy(), words.bounds
    )
    lengths[lengths < min_words] = 0

    repeat_starts = np.flatnonzero(lengths)
    maximal = repeat_starts[
        batches.is_run_start(repeat_starts + lengths[repeat_starts])
    ]
    span_start, span_end, span_doc = batches.merge_intervals(
        maximal, maximal + lengths[maximal], doc_idx[maximal]
    )
    in_repeat = np.zeros(len(lengths), np.int64)
    in_repeat[batches.concat_ranges(span_start, span_end - span_start)] = 1

    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    starts, ends, offsets = (
        i - np.searchsorted(continuation_bytes, i)
        for i in (words.starts, words.ends, bounds)
    )
    spans = batches.records(
        start=starts[span_start] - offsets[span_doc],
        end=ends[span_end - 1] - offsets[span_doc],
    )
    return batches.records(
        n_words=np.diff(words.bounds),
        word_chars=batches.reduce_groups(ends - starts, words.bounds),
        n_repeats=np.bincount(doc_idx[maximal], minlength=len(texts)),
        longest_repeat=batches.reduce_groups(lengths, words.bounds, np.maximum),
        n_repeat_words=batches.reduce_groups(in_repeat, words.bounds),
        repeat_chars=batches.reduce_groups(in_repeat * (ends - starts), words.bounds),
        repeat_spans=batches.lists_from_group_indices(spans, span_doc, len(texts)),
    )


def _longest_repeats(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated symbol sequence starting at each position."""
    suffix_lengths = batches.remaining_in_group(bounds)
    suffixes, ranks = _sort_suffixes(symbols, suffix_lengths)
    adjacent = np.flatnonzero(~batches.is_run_start(ranks[0][suffixes]))
    prev = suffixes[adjacent - 1]
    curr = suffixes[adjacent]
    lcp = np.zeros(len(adjacent), np.int64)
    max_lcp = np.minimum(suffix_lengths[prev], suffix_lengths[curr])
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        same_rank = rank.take(prev + lcp, mode="clip") == rank.take(
            curr + lcp, mode="clip"
        )
        lcp[same_rank & (lcp < max_lcp)] += 1 << level
    lengths = np.zeros(len(symbols), np.int64)
    lengths[prev] = lcp
    lengths[curr] = np.maximum(lengths[curr], lcp)
    return lengths


def _sort_suffixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array, built by prefix doubling, and each suffix's rank by its first 1, 2, 4, ... symbols.

    Each round sorts only the suffixes that are still tied. In prose, few ties remain after two rounds.
    """
    suffixes = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    keys = symbols
    ranks = [np.zeros(len(symbols), np.int32)]
    while True:
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        is_group_start = batches.is_run_start(keys[order])
        ranks[-1][suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        if not len(tied):
            return suffixes, ranks
        pos = suffixes[tied]
        prefix_len = 1 << (len(ranks) - 1)
        next_rank = np.where(
            prefix_len < suffix_lengths[pos],
            ranks[-1].take(pos + prefix_len, mode="clip") + 1,
            0,
        )
        keys = ranks[-1][pos].astype(np.int64) * (len(symbols) + 1) + next_rank
        ranks.append(ranks[-1].copy())
