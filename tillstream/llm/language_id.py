"""Language identification using one subword unigram model per language.

All languages share one public vocabulary. A text's likelihood is marginalised over all its segmentations, so no
language is penalised by a tokenizer's arbitrary choice of splits. Pieces never cross word boundaries, so the
likelihood factorises over words and each distinct word is scored only once per batch.

Some language always ranks highest, even for noise or an unseen script. Each text is therefore also scored against
a uniform background model, and is considered out of distribution if its best language does not beat that baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstream.llm import batches
from tillstream.llm.documents import with_struct_fields
from tillstream.llm.piece_lattice import PieceLattice
from tillstream.llm.vocabularies import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_BOUNDARY_MARKER,
    get_normal_pieces,
    read_tokenizer,
)
from tillstream.operators.frames import literal_array
from tillstream.workspace import ScratchSpace, get_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Minimum probability mass spread uniformly over the vocabulary, so an unseen piece cannot rule out a language.
_SMOOTHING = 0.01
# Relative frequency of the space piece when words are segmented into single characters.
_BLANK_SHARE = 0.1
# Longer words are scored in chunks of this size to bound the number of steps in the forward algorithm.
_PART_BYTES = 256
# Maximum size (words x languages) of one pass of the forward algorithm.
_LATTICE_CELLS = 1 << 15
_PREDICTION_SCHEMA = "lang_pred string, score double, fit double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language priors (fraction of training documents) and piece probabilities (one row per language)."""

    lattice: PieceLattice
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray


def train(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    docs_per_language: int = 5000,
    n_iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities on the `text` and `lang` columns with `n_iterations` of expectation maximisation (EM).

    Rows with a null language or no letters are ignored. Texts are deduplicated, and a language with more than
    `docs_per_language` distinct texts is downsampled to roughly that many by text hash. Priors use the row counts
    before deduplication and sampling. `vocabulary_path` points to a SentencePiece model; only its pieces are used.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    text_counts = valid_docs.groupBy("lang", F.xxhash64("text")).count()
    totals = (
        text_counts.groupBy("lang")
        .agg(F.sum("count"), F.count("*"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    doc_counts = {lang: n_rows for lang, n_rows, _ in totals}
    distinct_counts = [n_texts for *_, n_texts in totals]
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    lattice = PieceLattice(_load_pieces(vocabulary_path))
    uniform_probs = np.full(
        (len(doc_counts), len(lattice.pieces)), 1 / len(lattice.pieces)
    )
    model = LanguageModel(
        lattice,
        list(doc_counts),
        np.array(list(doc_counts.values())) / sum(doc_counts.values()),
        uniform_probs,
    )
    if not doc_counts:
        return model

    language_index = (
        F.array_position(literal_array(doc_counts, "string"), F.col("lang")) - 1
    ).cast("int")
    is_sampled = (
        F.pmod(
            F.xxhash64("text"),
            F.get(literal_array(distinct_counts, "long"), language_index),
        )
        < docs_per_language
    )
    sample = (
        valid_docs.filter(is_sampled)
        .select(language_index.alias("language"), "text")
        .distinct()
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language int, word string, uses long"
    )
    repartitioned = partial_counts.repartition(
        get_parallelism(labelled_docs.sparkSession), "word"
    )
    with ScratchSpace(labelled_docs.sparkSession) as scratch:
        word_counts = scratch.keep(
            repartitioned.groupBy("language", "word").agg(F.sum("uses").alias("uses")),
            "words",
        )
        for _ in range(n_iterations):
            model = _run_em_iteration(model, word_counts)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of the full `text`, adding `lang_pred`, its posterior probability `score`, and `fit`.

    `fit` is the log-likelihood ratio of the predicted language to the background model, in bits per word. It is
    negative for text in a language the model was not trained on.

    Texts that are null or have no letters get `und` with score and fit 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Prediction is case-insensitive and reads only `text`. Duplicate rows
    get the same prediction, empty input returns no rows, and existing output columns are overwritten.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "fit": F.lit(0.0)}
        )
    predict_udf = batches.batch_udf(
        lambda: partial(_predict, model), _PREDICTION_SCHEMA, 5 << 20
    )
    return with_struct_fields(docs, predict_udf(F.when(_has_letter(), F.col("text"))))


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, min_fit: float = 0.0
) -> DataFrame:
    """Run `identify` and keep the documents that meet `min_score` and `min_fit`.

    Texts that are null or have no letters are always dropped. If the model has no languages, all others are kept.
    """
    is_accepted = (
        (F.col("score") >= min_score) & (F.col("fit") >= min_fit)
        if model.languages
        else F.lit(True)
    )
    return identify(docs.filter(_has_letter()), model).filter(is_accepted)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _load_pieces(vocabulary_path: str | None) -> list[bytes]:
    vocabulary = SentencePieceProcessor(
        model_proto=read_tokenizer(vocabulary_path, SENTENCEPIECE_MODEL_FILE)
    )
    return [
        piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        for piece in get_normal_pieces(vocabulary)
    ]


def _run_em_iteration(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration. The driver collects at most one value per (language, piece) pair."""
    partial_counts = word_counts.mapInArrow(
        partial(_compute_expected_counts, model), "cell long, uses double"
    )
    expected_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros_like(model.probabilities)
    counts.flat[expected_counts["cell"].to_numpy()] = expected_counts["uses"].to_numpy()
    n_tokens, n_types = (
        matrix.sum(axis=1, keepdims=True) for matrix in (counts, np.minimum(counts, 1))
    )
    # Witten-Bell smoothing: languages with little training data reserve more probability mass for unseen pieces.
    unseen_mass = np.maximum((n_types + 1) / (n_types + 1 + n_tokens), _SMOOTHING)
    return replace(
        model,
        probabilities=(1 - unseen_mass) * counts / np.maximum(n_tokens, 1)
        + unseen_mass / counts.shape[1],
    )


def _words(texts: pa.Array) -> batches.Words:
    return batches.split_words(*batches.to_byte_buffer(pc.utf8_lower(texts)))


def _split_by_language(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in rows:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(rows):
        words, counts = _words(batch["text"]).strings.value_counts().flatten()
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(words)),
                "word": words.cast("string"),
                "uses": counts,
            }
        )


def _compute_expected_counts(
    model: LanguageModel, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(model.probabilities)
    for language, batch in _split_by_language(rows):
        data, part_bounds, word_bounds = _split_word_parts(batch["word"])
        weights = np.repeat(batch["uses"].to_numpy(), np.diff(word_bounds))
        language_index = language.as_py()
        counts[language_index] += model.lattice.expected_counts(
            data, part_bounds, weights, model.probabilities[language_index]
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
    )


def _split_word_parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk space-prefixed words, returning the bytes, the parts' byte offsets and the words' offsets into the parts."""
    data, bounds = batches.to_byte_buffer(pc.binary_replace_slice(words, 0, 0, " "))
    part_counts = -(-np.diff(bounds) // _PART_BYTES)
    starts = np.repeat(bounds[:-1], part_counts) + _PART_BYTES * batches.concat_ranges(
        np.zeros_like(part_counts), part_counts
    )
    return data, np.append(starts, len(data)), batches.sizes_to_bounds(part_counts)


def _background_probabilities(lattice: PieceLattice) -> np.ndarray:
    """Return a uniform distribution with extra mass on the space piece, which starts words in every language."""
    probabilities = np.full(
        len(lattice.pieces), (1 - _BLANK_SHARE) / len(lattice.pieces)
    )
    probabilities[lattice.pieces.index(b" ")] += _BLANK_SHARE
    return probabilities


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = _words(texts)
    encoded = words.strings.dictionary_encode()
    # Batch words of similar length, since a forward pass takes as many steps as its longest word.
    length_order = np.argsort(pc.binary_length(encoded.dictionary).to_numpy())
    data, part_bounds, word_bounds = _split_word_parts(
        encoded.dictionary.take(length_order)
    )
    candidate_probs = np.asfortranarray(
        np.vstack([model.probabilities, _background_probabilities(model.lattice)])
    )
    batch_size = _LATTICE_CELLS // len(candidate_probs)
    batch_bounds = (
        part_bounds[start : start + batch_size + 1]
        for start in range(0, len(part_bounds), batch_size)
    )
    part_loglik = np.hstack(
        [
            model.lattice.log_likelihoods(data, bounds, candidate_probs)
            for bounds in batch_bounds
        ]
    )

    word_indices = np.argsort(length_order)[encoded.indices.to_numpy()]
    text_loglik = [
        batches.reduce_groups(
            batches.reduce_groups(row, word_bounds)[word_indices], words.bounds
        )
        for row in part_loglik
    ]
    language_loglik = np.stack(text_loglik[:-1], axis=1)
    background_loglik = text_loglik[-1]
    log_joint = language_loglik + np.log(model.priors)
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    best_indices = log_joint.argmax(axis=1)
    is_valid = texts.is_valid()
    log_ratio_bits = (
        language_loglik[np.arange(len(best_indices)), best_indices] - background_loglik
    ) / np.log(2)
    return batches.records(
        lang_pred=pc.if_else(
            is_valid, pa.array(model.languages).take(best_indices), UNDETERMINED
        ),
        score=pc.if_else(is_valid, posterior, 0.0),
        fit=log_ratio_bits / np.maximum(np.diff(words.bounds), 1),
    )
