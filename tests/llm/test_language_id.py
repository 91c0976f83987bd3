import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tillstream.llm import batches, language_id, queries
from tillstream.llm.documents import read_documents
from tillstream.llm.piece_lattice import PieceLattice

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the ing and er on st",
    "bb": "sch ein ung ge lich ü",
    "cc": "да не то ра ко ли",
}
WORDS = [b"abab", b"a", b"aaaaaaaab", b"cab\xff", b"bb"]


def enumerate_segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = [piece for piece in pieces if word.startswith(piece)]
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice([b"ab", b"aa", b"aaa", b"bab", b"abab", b"cabs"])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(40)
    ]
    rows += [(None, "no label"), ("dd", None), ("ee", "123")]
    return language_id.train(
        spark.createDataFrame(rows, "lang string, text string"), docs_per_language=20
    )


def test_duplicates_affect_priors_without_shrinking_sample(spark):
    rng = random.Random(2)
    rows = [
        (lang, generate_text(rng, 30, SYLLABLES[lang]))
        for lang in ("aa", "bb")
        for _ in range(20)
    ]
    baseline_model, model_with_duplicates = (
        language_id.train(
            spark.createDataFrame(training_rows, "lang string, text string"),
            docs_per_language=20,
        )
        for training_rows in (rows, rows + rows[:1] * 1960)
    )
    assert np.allclose(
        model_with_duplicates.probabilities,
        baseline_model.probabilities,
        rtol=1e-9,
        atol=0,
    )
    assert model_with_duplicates.priors == pytest.approx([0.99, 0.01])


def test_forward_algorithm_sums_over_all_segmentations(lattice):
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(lattice.pieces)), 2)
    actual = lattice.log_likelihoods(
        *batches.to_byte_buffer(pa.array(WORDS)), probabilities
    )
    for distribution, log_likelihoods in zip(probabilities, actual):
        piece_probs = dict(zip(lattice.pieces, distribution))
        word_probs = [
            sum(
                math.prod(map(piece_probs.get, seg))
                for seg in enumerate_segmentations(word, piece_probs)
            )
            for word in WORDS
        ]
        assert log_likelihoods == pytest.approx(np.log(word_probs))


def test_long_low_probability_word_does_not_underflow(lattice):
    words = [b"", b"ab" * 8, b"a" * 17, b"abaaab" * 60 + b"c"]
    probabilities = np.random.default_rng(2).uniform(1e-9, 1e-6, len(lattice.pieces))
    log_probs = dict(zip(lattice.pieces, np.log(probabilities)))
    expected = []
    for word in words:
        log_forward = [0.0]
        for end in range(1, len(word) + 1):
            path_scores = [
                log_forward[end - len(piece)] + log_probs[piece]
                for piece in log_probs
                if word.endswith(piece, 0, end)
            ]
            log_forward.append(np.logaddexp.reduce(path_scores))
        expected.append(log_forward[-1])
    data, offsets = batches.to_byte_buffer(pa.array(words))
    assert lattice.log_likelihoods(data, offsets, probabilities[np.newaxis])[
        0
    ] == pytest.approx(expected)
    piece_counts = lattice.expected_counts(
        data, offsets, np.ones(len(words)), probabilities
    )
    assert piece_counts @ [len(piece) for piece in lattice.pieces] == pytest.approx(
        len(data)
    )


def test_expected_counts_are_weighted_by_segmentation_probability(lattice):
    probabilities = np.random.default_rng(1).uniform(0.1, 0.9, len(lattice.pieces))
    word_counts = np.array([3, 1, 2, 5, 1])
    piece_probs = dict(zip(lattice.pieces, probabilities))
    expected = Counter()
    for word, count in zip(WORDS, word_counts):
        segmentations = [
            (seg, math.prod(map(piece_probs.get, seg)))
            for seg in enumerate_segmentations(word, piece_probs)
        ]
        for seg, weight in segmentations:
            for piece in seg:
                expected[piece] += (
                    count * weight / sum(weight for _, weight in segmentations)
                )
    actual = lattice.expected_counts(
        *batches.to_byte_buffer(pa.array(WORDS)), word_counts, probabilities
    )
    assert actual == pytest.approx([expected[piece] for piece in lattice.pieces])


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == list(SYLLABLES)
    assert model.probabilities.sum(axis=1) == pytest.approx(1)


def test_identifies_unseen_texts_regardless_of_case_or_length(spark, model):
    rng, languages = random.Random(2), list(SYLLABLES)
    rows = [
        (i, generate_text(rng, 6, SYLLABLES[lang]))
        for i, lang in enumerate(languages)
        for _ in range(10)
    ]
    rows += [
        (2, generate_text(rng, 6, SYLLABLES["cc"]).upper()),
        (1, "schein" * 50_000),
    ]
    rows.append(
        (
            1,
            generate_text(rng, 20_000, SYLLABLES["aa"])
            + " "
            + generate_text(rng, 80_000, SYLLABLES["bb"]),
        )
    )
    predictions = (
        language_id.identify(documents(spark, rows), model).drop("text").collect()
    )
    assert len(predictions) == len(rows)
    assert all(
        row.lang_pred == languages[row.doc_id] and 0.9 < row.score <= 1
        for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    for row in language_id.identify(
        documents(spark, EDGE_CASE_DOCUMENTS, 11), model
    ).collect():
        has_letter = any(char.isalpha() for char in row.text or "")
        assert (
            (row.lang_pred in SYLLABLES and row.score >= 1 / 3)
            if has_letter
            else row[2:] == ("und", 0, 0)
        )


def test_rejects_noise_and_unknown_languages(spark, model):
    rng = random.Random(3)
    valid_texts = [
        generate_text(rng, 20, syllables) for syllables in SYLLABLES.values()
    ]
    valid_texts.append(f"{valid_texts[0]} λόγος")
    invalid_texts = [
        generate_text(rng, 20, "λο γο και το μη"),
        "这是一个测试" * 100,
        rng.randbytes(200).hex(),
        "12 34",
        "",
        None,
    ]
    filtered_df = language_id.keep_identified(
        documents(spark, enumerate([*valid_texts, *invalid_texts])), model
    )
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        enumerate(valid_texts)
    )


def test_model_trained_on_one_sentence_accepts_mostly_unseen_words(spark):
    model = language_id.train(
        spark.createDataFrame(
            [("en", "the cat sat on the mat")], "lang string, text string"
        )
    )
    docs = documents(spark, [(1, "a dog ran around the old house")])
    assert language_id.keep_identified(docs, model).count() == 1


def test_ties_resolve_to_first_language(spark):
    docs = spark.createDataFrame(
        [("y", "same text"), ("x", "same text")], "lang string, text string"
    )
    assert to_multiset(
        language_id.identify(docs, language_id.train(docs)), "lang_pred", "score"
    ) == {("x", 0.5): 2}


def test_unlabelled_corpus_is_undetermined(spark):
    docs = documents(spark, [(1, "some words")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert to_multiset(
        language_id.identify(docs, language_id.train(docs)), "lang_pred", "score"
    ) == {("und", 0): 1}


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "some words"), (2, "12"), (3, None)]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert to_multiset(
        language_id.keep_identified(docs, language_id.train(docs)), "doc_id"
    ) == {(1,): 1}


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    corrupted_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.95 * len(held_out)
    assert "xx" not in {row.lang_pred for row in held_out}
