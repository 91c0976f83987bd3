import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)
from tillstream.llm import anchors, queries, substring_dedup
from tillstream.llm.difference_cover import suffix_array
from tillstream.llm.documents import read_documents


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, deduplicated, tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        )


def run_substring_dedup(spark, rows, length, **options):
    result_rows = substring_dedup.remove_repeats(
        documents(spark, rows), length, **options
    ).collect()
    return to_multiset(
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed)))
        for row in result_rows
    )


@given(st.lists(st.integers(1, 3), max_size=60), st.sampled_from([1, 2**29]))
@settings(max_examples=500, database=None, deadline=None)
def test_suffix_array_matches_naive_sort(symbols, factor):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * factor).tolist() == expected


@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(1, 12),
)
@settings(max_examples=300, database=None, deadline=None)
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, length, num_candidates
):
    anchor_by_window = {}
    for text, segments in zip(
        texts,
        anchors.stretches(
            length, min(num_candidates, length), pa.array(texts)
        ).to_pylist(),
    ):
        windows = [
            (segment["start"] + offset, segment["anchor"])
            for segment in segments
            for offset in range(segment["windows"])
        ]
        assert [start for start, _ in windows] == list(range(len(text) - length + 1))
        assert all(
            anchor_by_window.setdefault(text[start : start + length], anchor) == anchor
            for start, anchor in windows
        )


@pytest.mark.parametrize("length", [1, 17, 200])
def test_removed_bytes_match_brute_force(spark, length):
    rng = random.Random(15)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(30)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4)) for _ in range(40)
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 40_000,
        f"{generate_text(rng, 30_000)} {texts[0]}",
    ]
    texts += ["é" * 150 + "è", "é" * 120 + "ê"]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    assert run_substring_dedup(spark, rows, length) == to_multiset(
        brute_force(rows, length)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "abcdef"), (2, "ghijkl"), (3, "defghi")]
    assert run_substring_dedup(spark, rows, 4) == to_multiset(
        (doc_id, text.encode(), ()) for doc_id, text in rows
    )


def test_passage_with_too_many_contexts_for_one_block_is_repartitioned(
    spark, monkeypatch
):
    candidates_per_level = []
    original_unique_windows = substring_dedup._unique_windows

    def spy_unique_windows(segments, length, num_candidates, *args):
        candidates_per_level.append(num_candidates)
        return original_unique_windows(segments, length, num_candidates, *args)

    monkeypatch.setattr(substring_dedup, "_unique_windows", spy_unique_windows)
    rng = random.Random(16)
    passages = [generate_text(rng, 30), generate_text(rng, 30)[:38], "z" * 50]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 9)}{passages[doc_id % 3]}{generate_text(rng, 9)}",
        )
        for doc_id in range(300)
    ]
    assert run_substring_dedup(spark, rows, 48, block_bytes=32) == to_multiset(
        brute_force(rows, 48)
    )
    assert candidates_per_level == [32, 2, 1]


def test_query_hashes_deduplicated_sample_documents(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (_, text), (doc_id, deduplicated, spans) in zip(
            rows, brute_force(rows, 200)
        )
    ]
    assert to_multiset(
        queries.repeated_passages_removed(spark, sample_dir).collect()
    ) == to_multiset(expected)
