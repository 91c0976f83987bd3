"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import (
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    personal_data,
    repetition,
    sentence_pieces,
    sharding,
    substring_dedup,
    vector_search,
)
from tillstream.llm.documents import read_documents, text_or_empty, with_struct_fields
from tillstream.llm.identifiers import IDENTIFIER_KINDS
from tillstream.sources.tables import table_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir)
    predictions_df = language_id.identify(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "fit"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters (`kept`).

    `base_failed` flags documents with fewer than 10 words or more than 20% of their words in repeats.
    """
    metrics_df = repetition.judge(read_documents(spark, data_dir))
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    flag_cols = [
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
    ]
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics_df.select(
        "doc_id", *metric_cols, *flag_cols, "covered", "longest_repeat", "n_repeats"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size.

    Sorting by text hash mixes the sources and keeps duplicates adjacent. The document id breaks ties so that
    a large duplicate group can span shards.
    """
    text = text_or_empty()
    records_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.format_string("%016x%016x", F.xxhash64(text), "doc_id").alias("key"),
    )
    sharded_df = sharding.assign_shards(records_df, F.col("key"), F.col("size"), shards)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in 10 or more documents and summarize the result per document."""
    deduped_df = line_dedup.drop_shared_lines(
        read_documents(spark, data_dir), min_docs=10
    )
    n_dropped = F.size("dropped_lines").cast("long").alias("n_dropped")
    return deduped_df.select(
        "doc_id",
        "n_lines",
        n_dropped,
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts with Jaccard similarity >= 0.85 on 4-word shingles."""
    config = jaccard_join.SimilarityConfig(words=4, threshold=0.85)
    components_df = jaccard_join.find_components(
        read_documents(spark, data_dir), config
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` neighbors by inner product for each embedding whose id is a multiple of `query_every`."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors_df = embeddings_df.select(
        "vec_id", vector_search.quantize(F.col("embedding")).alias("vector")
    )
    return vector_search.top_inner_products(
        vectors_df.filter(F.col("vec_id") % query_every == 0), vectors_df, k
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of the identifier spans, and all PII spans."""
    spans_df = personal_data.find_spans(read_documents(spark, data_dir))
    identifier_kinds = [kind.name for kind in IDENTIFIER_KINDS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifier_kinds
        ],
        F.sha2(format_spans(*identifier_kinds), 256).alias("base_sha256"),
        format_spans(*personal_data.SPAN_KINDS).alias("spans"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = with_struct_fields(
        read_documents(spark, data_dir), sentence_pieces.encode_checked("text")
    )
    n_tokens = F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", "round_trip")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 200 or more bytes that repeat in the corpus and summarize the result per document."""
    deduped_df = substring_dedup.remove_repeats(
        read_documents(spark, data_dir), min_bytes=200
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, capacity: int = 2048
) -> DataFrame:
    """Pack tokenized document chunks into sequences of at most `capacity` tokens and return each chunk's position."""
    chunks_df = packing.tokenize_and_chunk(read_documents(spark, data_dir), capacity)
    packed_df = packing.pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
