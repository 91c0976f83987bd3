import random
import time

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from tillstream.llm import queries, sentence_pieces
from tillstream.llm.documents import read_documents
from tillstream.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, read_tokenizer

# Appending these bytes to a model file sets its type to unigram without changing its pieces or scores.
UNIGRAM_PROTO_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=read_tokenizer(None, SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def rows(library):
    rng = random.Random(13)
    fragments = [" ", "  ", "\n", "\t", "a", "aaa", "=", "----", "the", "ing", "2024"]
    fragments += ["日本", "🧪", "\u0301", "\0", "<s>", "▁"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(400)]
    random_token_texts = [
        library.decode(rng.choices(range(259, 32000), k=20)) for _ in range(400)
    ]
    texts += [text.replace(" ", rng.choice(["", " "])) for text in random_token_texts]
    return [
        *enumerate([*texts, " " * 100, "ab" * 20_000, generate_text(rng, 50_000)]),
        *EDGE_CASE_DOCUMENTS,
    ]


def test_encode_and_decode_match_sentencepiece(spark, library, rows):
    encoded_df = documents(spark, rows).withColumn(
        "ids", sentence_pieces.encode("text")
    )
    actual = encoded_df.withColumn("decoded", sentence_pieces.decode("ids")).collect()
    assert len(actual) == len(rows)
    for _, text, ids, decoded in actual:
        assert (ids, decoded) == (
            (None, None)
            if text is None
            else (library.encode(text), text.replace("▁", " "))
        )


def test_unigram_segmentation_scores_at_least_as_high_as_sentencepiece(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        read_tokenizer(None, SENTENCEPIECE_MODEL_FILE) + UNIGRAM_PROTO_OVERRIDE
    )
    processor = SentencePieceProcessor(model_file=str(path))
    rng = random.Random(14)
    docs = documents(
        spark,
        enumerate(generate_text(rng, 3, "the ing tion a st é 🧪") for _ in range(300)),
    )
    for _, text, ids in docs.withColumn(
        "ids", sentence_pieces.encode("text", str(path))
    ).collect():
        assert processor.decode(ids) == text
        assert sum(map(processor.get_score, ids)) >= sum(
            map(processor.get_score, processor.encode(text))
        )


def test_encoding_time_is_comparable_for_one_long_word_and_many_short_words():
    def time_encoding(text):
        encoder = sentence_pieces._Encoder(
            read_tokenizer(None, SENTENCEPIECE_MODEL_FILE)
        )
        start_time = time.process_time()
        encoder(pa.array([text]))
        return time.process_time() - start_time

    words = [f"{number}{'日本' * 200}" for number in range(2000)]
    assert time_encoding(f"{''.join(words)} 語") < 6 * time_encoding(" ".join(words))


def test_decode_handles_special_and_invalid_token_ids(spark, library):
    word_ids = library.encode("word")
    expected_by_ids = {
        (1, *word_ids, 2): "word",
        (*word_ids, None, -1, 10**6): "word ⁇  ⁇  ⁇ ",
        (): "",
    }
    expected_by_ids[(library["<0xFF>"],)] = "\ufffd"
    df = spark.createDataFrame(
        [(list(ids),) for ids in expected_by_ids], "ids array<int>"
    )
    assert [
        row[0] for row in df.select(sentence_pieces.decode("ids")).collect()
    ] == list(expected_by_ids.values())


def test_cache_eviction_between_batches_does_not_change_token_ids(
    spark, configure, monkeypatch, library, rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr("tillstream.llm.vocabularies.MEMORY_BYTES", 4000)
    actual = (
        documents(spark, rows[:200], 1)
        .select("text", sentence_pieces.encode("text"))
        .collect()
    )
    assert all(ids == library.encode(text) for text, ids in actual)


def test_all_sample_documents_round_trip(spark, library, sample_dir):
    result_df = queries.sentence_piece_ids(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    assert all(
        row.round_trip and row.ids == library.encode(row.text)
        for row in result_df.collect()
    )
