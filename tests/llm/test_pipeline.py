import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tests.llm.test_packing import reference_pieces
from tillstream.workspace import materialize

CONFLICTING_COLUMNS = [
    "score",
    "lang_pred",
    "n_lines",
    "dropped_lines",
    "spans",
    "row",
    "rest",
    "doc",
    "length",
    "ids",
]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents that exercise every stage and the expected cleaned rows. The email address is fictitious."""
    rng = random.Random(19)
    bodies = [generate_text(rng, 120) for _ in range(14)]
    texts = {doc_id: f"{bodies[doc_id]}\nAll rights reserved" for doc_id in range(12)}
    texts |= {
        20: "ALL RIGHTS RESERVED",
        21: f"{bodies[3]} more",
        22: f"{bodies[12]} a@example.org",
    }
    texts |= {23: bodies[13] * 500, 24: generate_text(rng, 120, "λο γο και το μη")}
    expected_texts = {
        **dict(enumerate(bodies[:12])),
        0: texts[0],
        22: f"{bodies[12]} [EMAIL]",
        23: texts[23],
    }
    edge_cases_with_letters = {
        (doc_id, text)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        if any(map(str.isalpha, text or ""))
    }
    lang = (
        F.when(F.col("doc_id").isin(0, 1, 2, 24), None)
        .when(F.col("doc_id") > 0, "xx")
        .otherwise("en")
    )
    extra_columns = {"lang": lang, "source": F.lit(None).cast("string")}
    extra_columns |= {
        "n_chars": F.length("text"),
        **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")),
    }
    docs = documents(spark, [*texts.items(), *EDGE_CASE_DOCUMENTS]).withColumns(
        extra_columns
    )
    return docs, [*expected_texts.items(), *edge_cases_with_letters]


def test_cleaning_stages_clean_text_and_preserve_schema(spark, corpus):
    docs, expected_docs = corpus
    for name, stage in corpus_pipeline.STAGES[:-1]:
        cleaned_df = materialize(stage(spark, docs, ""), name)
        assert cleaned_df.dtypes == docs.dtypes
        docs = cleaned_df
    expected = [
        (doc_id, text, len(text), *["mine"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in expected_docs
    ]
    assert to_multiset(
        docs, "doc_id", "text", "n_chars", *CONFLICTING_COLUMNS
    ) == to_multiset(expected)


def test_pipeline_packs_cleaned_documents(spark, corpus, tmp_path):
    docs, expected_docs = corpus
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_multiset(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == to_multiset(reference_pieces(expected_docs, 2048))


def test_empty_corpus_produces_no_sequences(spark, corpus, tmp_path):
    corpus[0].limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
