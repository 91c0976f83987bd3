import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    to_multiset,
    documents,
    generate_text,
)
from tillstream.llm import line_dedup
from tillstream.llm.sketches import FrequencySketch, RepeatFilter


def normalize_line(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def brute_force(rows, min_docs):
    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize_line(line)].add((doc_id, text))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize_line(line)
            or len(docs_by_line[normalize_line(line)]) < min_docs
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines)


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_dedup_is_exact_regardless_of_filter_size(spark, filter_bytes):
    rng = random.Random(7)
    common_lines = [
        "Home",
        " home\r",
        "HOME ",
        "Été",
        "éTé",
        "",
        " ",
        *(generate_text(rng, 2) for _ in range(100)),
    ]
    doc_lines = [
        [
            rng.choice([*common_lines[: rng.randint(1, 107)], generate_text(rng, 5)])
            for _ in range(6)
        ]
        for _ in range(150)
    ]
    rows = [
        *enumerate(map("\n".join, doc_lines)),
        (900, "only here\n" * 20),
        (901, "home\nown\n" * 50_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    cleaned_df = line_dedup.drop_shared_lines(
        documents(spark, rows), min_docs=4, filter_bytes=filter_bytes
    )
    assert to_multiset(cleaned_df, "doc_id", "text", "n_lines") == to_multiset(
        brute_force(rows, 4)
    )


def test_optionally_keeps_first_occurrence_and_short_lines(spark, monkeypatch):
    monkeypatch.setattr("tillstream.operators.skew.BROADCAST_BYTES", 0)
    monkeypatch.setattr("tillstream.operators.skew.ROWS_PER_SALT", 1)
    rows = [
        (None, "menu"),
        (2, "b\nMenu\nmenu\nok"),
        (3, "menu\nok\nc"),
        (4, "twice"),
        (4, "twice"),
    ]
    cleaned_rows = line_dedup.drop_shared_lines(
        documents(spark, rows), min_docs=2, min_chars=3, keep_first=True
    ).collect()
    assert to_multiset(
        (row.doc_id, row.text, *row.dropped_lines) for row in cleaned_rows
    ) == to_multiset(
        [
            (None, "", 0),
            (2, "b\nMenu\nok", 2),
            (3, "ok\nc", 0),
            (4, "twice"),
            (4, "twice"),
        ]
    )


def test_repeat_filter_flags_all_duplicates_with_few_false_positives(spark):
    hashes = np.random.default_rng(8).integers(-(2**63), 2**63, 50_000)
    hashes_df = spark.createDataFrame(
        np.concatenate([hashes, hashes[:1000]])
    ).repartition(5)
    repeat_filter = RepeatFilter.build(
        hashes_df, lambda column: column.to_numpy().view(np.uint64), 51_000, 1 << 14
    )
    is_candidate = repeat_filter.suspects(hashes.view(np.uint64))
    assert repeat_filter.words.nbytes == 1 << 14
    assert is_candidate[:1000].all() and is_candidate[1000:].mean() < 0.005


def test_frequency_sketch_counts_every_hash(spark):
    hashes = np.random.default_rng(9).integers(-(2**63), 2**63, 2000)
    hashes_df = spark.createDataFrame(
        np.concatenate([hashes, hashes[:1].repeat(500)])
    ).repartition(5)
    sketch = FrequencySketch.build(hashes_df, lambda column: column.to_numpy(), 1 << 16)
    assert sketch.counts.sum() == 2500
    assert sketch.estimate(hashes)[0] >= 501 and np.median(sketch.estimate(hashes)) == 1
