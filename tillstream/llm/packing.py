"""Sequence packing for tokenised documents using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of chunk lengths, whose size depends on the sequence length rather
than the corpus size. The plan gives the number of sequences for each pattern of lengths. Each chunk is then
assigned a slot based on its length and its rank among chunks of that length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm import batches
from tillstream.llm.vocabularies import WORD_BPE_FILE, WordEncoder, read_tokenizer
from tillstream.operators.frames import free_name, literal_array
from tillstream.workspace import ScratchSpace, get_parallelism

# Token ids are stored in the format a data loader reads: contiguous little-endian uint32 values.
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]
_WORDS_PER_CALL = 256
_ORDERS = 1 << 62


class PackingPattern(NamedTuple):
    """A layout shared by `sequences` sequences of `tokens` tokens. `parts` holds (length, count) pairs, longest first."""

    tokens: int
    parts: tuple[tuple[int, int], ...]
    sequences: int


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each `text` without truncation, append `end_id`, and split into chunks of at most `capacity` tokens.

    Each chunk has its `doc_id`, its token offset `start`, its `length`, the document's total `doc_tokens`, and its
    `ids` as `ID_TYPE` bytes. Null or empty text yields only `end_id`, and duplicate rows are chunked separately.
    Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = read_tokenizer(tokenizer_path, WORD_BPE_FILE).decode()
    chunk_udf = batches.batch_udf(
        lambda: partial(
            _chunk_batch, _make_text_encoder(tokenizer_json), capacity, end_id
        ),
        _PIECES_SCHEMA,
        4 << 20,
    )
    return docs.select("doc_id", chunk_udf("text").alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, both zero-based and without gaps.

    `chunks` must have `doc_id`, `start` and a `length` from 1 to `capacity`. Chunks of equal length are ordered by
    a hash of `doc_id` and `start`, so the result does not depend on how the input is partitioned.
    """
    spark = chunks.sparkSession
    bucket_col, base_rank_col, rank_col, slot_col = (
        free_name(name, chunks) for name in ("lane", "before", "rank", "slot")
    )
    with ScratchSpace(spark) as scratch:
        chunks = scratch.result(chunks, "pieces")
    histogram = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    # The plan has at most two patterns per length, each with at most sqrt(2 * capacity) distinct lengths.
    slot_rows = np.array(
        list(_generate_slots(plan_patterns(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = spark.createDataFrame(pa.table(list(slot_rows.T), _SLOT_COLUMNS))

    # Full-length chunks or duplicate texts can skew the input, so each length is ranked in a number of buckets
    # proportional to its row count. The total is at most the number of lengths plus the number of tasks.
    rows_per_task = max(sum(histogram.values()) / get_parallelism(spark), 1)
    bucket_widths = [
        _ORDERS // ceil(histogram.get(length, 1) / rows_per_task)
        for length in range(capacity + 1)
    ]
    sort_key = F.pmod(F.xxhash64("doc_id", "start"), F.lit(_ORDERS))
    bucket_index = F.call_function(
        "div", sort_key, literal_array(bucket_widths, "long")[F.col("length")]
    )
    chunks = chunks.withColumn(bucket_col, bucket_index * capacity + F.col("length"))
    base_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket_col)
    ) - F.col("count")
    bucket_offsets = F.broadcast(
        chunks.groupBy("length", bucket_col)
        .count()
        .select(bucket_col, base_rank.alias(base_rank_col))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy(bucket_col).orderBy(sort_key, "doc_id", "start")
        )
        - 1
    )
    ranked_chunks = chunks.join(bucket_offsets, bucket_col).withColumn(
        rank_col, F.col(base_rank_col) + rank_in_bucket
    )

    slot = F.col(slot_col)
    rank_in_slot = F.col(rank_col) - F.col(slot_col)["first_rank"]
    join_condition = (
        (F.col("length") == slot["length"])
        & (rank_in_slot >= 0)
        & (F.col(rank_col) < slot["end_rank"])
    )
    packed_chunks = ranked_chunks.join(
        F.broadcast(slots.select(F.struct("*").alias(slot_col))), join_condition
    )
    placement_cols = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", rank_in_slot, slot["per_sequence"]),
        "offset": slot["first_offset"]
        + rank_in_slot % slot["per_sequence"] * F.col("length"),
    }
    return packed_chunks.withColumns(placement_cols).drop(
        bucket_col, base_rank_col, rank_col, slot_col
    )


def assemble(
    packed_chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with its `n_tokens`, the `doc_ids` and `offsets` of its chunks, and its `ids`.

    The ids are padded to `capacity` unless the token count is a power of two, which fills a smaller batch shape.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    target_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
        * ID_TYPE.itemsize
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(ids, target_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes()))
    boundary_cols = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return sequences.select(
        "sequence_id", "n_tokens", *boundary_cols, padded_ids.alias("ids")
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the currently shortest sequences, opening new ones when none has room."""
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].tokens + length <= capacity:
                shortest = heapq.heappop(patterns)
                per_sequence = 1
            else:
                per_sequence = min(capacity // length, remaining)
                shortest = PackingPattern(0, (), remaining // per_sequence)
            n_extended = min(shortest.sequences, remaining)
            if n_extended < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - n_extended),
                )
            parts = Counter(dict(shortest.parts)) + Counter({length: per_sequence})
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.tokens + per_sequence * length,
                    tuple(parts.items()),
                    n_extended,
                ),
            )
            remaining -= per_sequence * n_extended
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one `_SLOT_COLUMNS` row per pattern and length, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.parts:
            end_rank = next_rank[length] + per_sequence * pattern.sequences
            yield length, next_rank[length], end_rank, per_sequence, sequence_id, offset
            next_rank[length], offset = end_rank, offset + per_sequence * length
        sequence_id += pattern.sequences


def _make_text_encoder(tokenizer_json: str) -> batches.BatchFunction:
    """Build a text-to-ids encoder. Tokenizers with an end-of-word suffix drop whitespace, so they can encode per word."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_encoder = WordEncoder(partial(_encode_words, tokenizer))

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words = batches.split_words(*batches.to_byte_buffer(texts))
        return word_encoder(words.strings, words.bounds)

    def encode_full_text(texts: pa.Array) -> pa.Array:
        ids = (
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(ids, pa.list_(pa.int32()))

    return (
        encode_by_word
        if getattr(tokenizer.model, "end_of_word_suffix", None)
        else encode_full_text
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in space-joined batches, since the tokenizer's per-call overhead exceeds the cost of one word."""
    word_offsets = batches.sizes_to_bounds(pc.utf8_length(words).to_numpy() + 1)
    ids = [np.empty(0, np.int32)]
    token_offsets = [np.empty(0, np.int64)]
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        text = " ".join(
            words[batch_start : batch_start + _WORDS_PER_CALL].to_numpy(False)
        )
        encoding = tokenizer.encode(text, add_special_tokens=False)
        ids.append(np.array(encoding.ids, np.int32))
        token_offsets.append(
            word_offsets[batch_start]
            + np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        )
    word_indices = (
        np.searchsorted(word_offsets, np.concatenate(token_offsets), "right") - 1
    )
    return batches.lists_from_group_indices(
        np.concatenate(ids), word_indices, len(words)
    )


def _chunk_batch(
    encode: batches.BatchFunction, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    encoded = encode(texts)
    ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    ).astype(ID_TYPE)
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    chunk_counts = -(-token_counts // capacity)
    start = capacity * batches.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    doc_tokens = np.repeat(token_counts, chunk_counts)
    length = np.minimum(doc_tokens - start, capacity)
    id_bytes = batches.from_byte_buffer(
        ids.view(np.uint8), ID_TYPE.itemsize * batches.sizes_to_bounds(length)
    ).cast(pa.binary())
    chunks = batches.records(
        start=start, length=length, doc_tokens=doc_tokens, ids=id_bytes
    )
    return batches.lists_from_bounds(chunks, batches.sizes_to_bounds(chunk_counts))
