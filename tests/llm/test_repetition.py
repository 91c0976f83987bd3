import random
import re
from collections import Counter
from itertools import groupby

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)
from tillstream.llm import queries, repetition
from tillstream.llm.documents import read_documents


def find_repeated_word_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def brute_force(text, min_words):
    words = split_words(text)
    word_spans = [
        match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text or "")
    ]
    word_ranges = [
        (start, end)
        for start in range(len(words))
        for end in range(start + min_words, len(words) + 1)
    ]
    counts = Counter(tuple(words[start:end]) for start, end in word_ranges)
    repeats = {
        (start, end)
        for start, end in word_ranges
        if counts[tuple(words[start:end])] > 1
    }
    maximal_lengths = [
        end - start
        for start, end in repeats
        if not {(start - 1, end), (start, end + 1)} & repeats
    ]
    repeated_positions = sorted(find_repeated_word_positions(words, min_words))
    groups = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(repeated_positions), lambda pair: pair[1] - pair[0]
        )
    ]
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeats": len(maximal_lengths),
        "longest_repeat": max(maximal_lengths, default=0),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(words[pos]) for pos in repeated_positions),
        "repeat_spans": [
            (word_spans[group[0]][0], word_spans[group[-1]][1]) for group in groups
        ],
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(3)
    tokens = ["a ", "a\n", "é😀 ", "#b\t ", "A \n"]
    texts = [
        "".join(rng.choices(tokens[: rng.randint(1, 5)], k=rng.randint(0, 50)))
        for _ in range(300)
    ]
    for min_words in (1, 5):
        actual = repetition.add_quality_metrics(
            documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS]), min_words
        ).collect()
        assert len(actual) == len(texts) + len(EDGE_CASE_DOCUMENTS)
        for row in actual:
            assert row.asDict() == {
                "doc_id": row.doc_id,
                "text": row.text,
                **brute_force(row.text, min_words),
            }


def test_each_threshold_rejects_documents_independently(spark):
    rng = random.Random(4)
    phrase = generate_text(rng, 10)
    passage = generate_text(rng, 101)
    texts = {
        1: generate_text(rng, 500),
        2: " ".join(f"{phrase} {generate_text(rng, 10)}" for _ in range(10)),
        3: f"{passage} x {generate_text(rng, 5000)} {passage}",
        4: "spam " * 300_000,
        5: None,
    }
    rows_by_id = {
        row.doc_id: row
        for row in repetition.judge(documents(spark, texts.items()))
        .drop("text")
        .collect()
    }
    assert {doc_id: row.kept for doc_id, row in rows_by_id.items()} == {
        1: True,
        2: False,
        3: False,
        4: False,
        5: True,
    }
    assert rows_by_id[2].longest_repeat < 100 and rows_by_id[3].covered < 0.2
    assert (
        rows_by_id[3].longest_repeat,
        rows_by_id[4].longest_repeat,
        rows_by_id[4].covered,
    ) == (101, 299_999, 1)


def test_query_counts_words_in_repeated_ngrams_and_keeps_most_prose(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    result_df = queries.repetition_verdicts(spark, sample_dir)
    expected = []
    for row in docs.collect():
        n_words = len(split_words(row.text))
        n_repeat_words = len(find_repeated_word_positions(split_words(row.text), 5))
        expected.append(
            (
                row.doc_id,
                n_words,
                n_repeat_words,
                n_words < 10 or 100 * n_repeat_words > 20 * n_words,
            )
        )
    assert to_multiset(
        result_df, "doc_id", "n_words", "n_repeat_words", "base_failed"
    ) == to_multiset(expected)
    outcome_counts = to_multiset(result_df, "base_failed", "kept")
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, True] > 20 * outcome_counts[False, False]
    )
