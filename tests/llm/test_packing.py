import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tillstream.llm import packing, queries
from tillstream.llm.documents import read_documents
from tillstream.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, WORD_BPE_FILE


def get_tokenizer_path(tokenizer_name):
    return str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], tokenizer_name))


def reference_pieces(rows, max_length, tokenizer_name=WORD_BPE_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), max_length):
            chunk = token_ids[start : start + max_length]
            yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def check_sequence_sizes(packed_rows):
    """Assert that sequence ids and chunk offsets are contiguous, and return the token count of each sequence."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(length for _, length in chunks) for chunks in sequences.values()]


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
@settings(database=None, deadline=None)
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if not sizes or min(sizes) + length > 24:
            sizes.append(0)
        sizes[sizes.index(min(sizes))] += length
    patterns = packing.plan_patterns(histogram, 24)
    assert sorted(
        pattern.tokens for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(sizes)
    packed_lengths = [
        length
        for _, parts, num_sequences in patterns
        for length, count in parts
        for _ in range(count * num_sequences)
    ]
    assert Counter(packed_lengths) == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_rejects_chunk_exceeding_sequence_length():
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.plan_patterns({9: 1}, 8)


@pytest.mark.parametrize("tokenizer_name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, tokenizer_name):
    rng = random.Random(17)
    fragments = [" ", "\n", "\xa0", "\x1c", "\u0301", "e", "ΟΔΟΣ", "İ", "'s", "'"]
    fragments += ["it", "42", "?!", "🧪", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)]
    rows = [
        *enumerate([*texts, generate_text(rng, 30_000), "\xa0"]),
        *EDGE_CASE_DOCUMENTS,
    ]
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows), 32, tokenizer_path=get_tokenizer_path(tokenizer_name)
    )
    assert to_multiset(chunks_df.collect()) == to_multiset(
        reference_pieces(rows, 32, tokenizer_name)
    )


def test_skewed_lengths_pack_efficiently_regardless_of_partitioning(spark):
    rng = random.Random(18)
    rows = [
        (doc_id, 0, 10 if doc_id % 3 else rng.randint(1, 64)) for doc_id in range(3000)
    ]
    chunks_df = spark.createDataFrame(rows, "doc_id long, start long, length long")
    packed_rows = packing.pack(chunks_df, 64).collect()
    sizes = check_sequence_sizes(packed_rows)
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(rows)
    assert max(sizes) <= 64 and sum(sizes) > 0.95 * 64 * len(sizes)
    assert to_multiset(
        packing.pack(chunks_df.repartition(5), 64).collect()
    ) == to_multiset(packed_rows)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    sizes = {1: 7, 2: 5, 3: 4, 4: 4, 5: 4}
    rows = [
        (doc_id, 0, size, np.full(size, doc_id, "<u4").tobytes())
        for doc_id, size in sizes.items()
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, ids binary"
    )
    sequences = (
        packing.assemble(packing.pack(chunks_df, 8), 8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert [(row.n_tokens, row.offsets) for row in sequences] == [
        (8, [0, 4]),
        (7, [0]),
        (5, [0]),
        (4, [0]),
    ]
    assert token_ids[1:3] == [[1] * 7 + [9], [2] * 5 + [9] * 3]
    assert token_ids[0] + token_ids[3] == [
        doc_id
        for doc_id in sequences[0].doc_ids + sequences[3].doc_ids
        for _ in range(4)
    ]


def test_query_packs_sample_data_with_low_padding_overhead(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*chunk[:3], zlib.crc32(chunk[4]), chunk[3])
        for chunk in reference_pieces(rows, 2048)
    ]
    sizes = check_sequence_sizes(packed_rows)
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    assert max(sizes) <= 2048 and sum(sizes) > 0.99 * 2048 * len(sizes)
