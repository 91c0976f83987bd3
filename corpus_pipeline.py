"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the data
directory. All stages except the last preserve the input columns. Shuffle-heavy stages alternate with Python-heavy
ones, so each stage first triggers an executor GC to release the heap allocated by the previous stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import jaccard_join, language_id, line_dedup, packing, personal_data
from tillstream.llm.command import run_command
from tillstream.llm.documents import WORD_CHARACTER, read_documents, apply_text_operator
from tillstream.workspace import ScratchSpace, trigger_executor_gc


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the corpus labels and keep documents likely to be in a known language.

    Drops null texts, texts without letters, noise and unknown languages. Documents are not dropped just for
    being unlabelled. If the corpus has no labels, every text containing a letter is kept.
    """
    trigger_executor_gc(spark)
    model = language_id.train(docs)
    return apply_text_operator(docs, lambda df: language_id.keep_identified(df, model))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping the first occurrence. Drop documents this empties."""
    trigger_executor_gc(spark)
    is_emptied = (F.size("dropped_lines") > 0) & ~F.col("text").rlike(WORD_CHARACTER)
    return apply_text_operator(
        docs,
        lambda df: line_dedup.drop_shared_lines(df, keep_first=True).filter(
            ~is_emptied
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard >= 0.8). Texts with no words are kept."""
    trigger_executor_gc(spark)
    return jaccard_join.keep_one_per_component(
        docs, jaccard_join.SimilarityConfig(words=5, threshold=0.8)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that disclose them. No documents are dropped."""
    trigger_executor_gc(spark)
    return apply_text_operator(docs, personal_data.sanitise)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 2,048 tokens."""
    trigger_executor_gc(spark)
    packed_df = packing.pack(packing.tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        return scratch.result(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    run_command(__doc__, {"pipeline": run})
