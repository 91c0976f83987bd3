"""Helpers for reading the documents table and adding operator results to its rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.frames import free_name
from tillstream.sources.tables import table_path

# A word character is anything except ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, whose schema includes at least `doc_id`, `text` and `lang`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def row_key() -> Column:
    """Return the composite key column `row`, which identifies a document even when ids are null or duplicated.

    Rows with the same id and text share a key, so they are treated as one document and get the same results.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row")


def id_sort_key(*extra_cols: str) -> Column:
    """Return a struct of `row` and `extra_cols` that sorts by id, nulls last."""
    return F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row", *extra_cols)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `docs` as a top-level column."""
    temp_col = free_name("fields", docs)
    with_struct = docs.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join the non-key columns of `results` onto `docs`. `results` must have at most one row per `row` key."""
    join_key = free_name("row", docs, results)
    keyed_docs = docs.withColumn(join_key, row_key()).drop(
        *[name for name in results.columns if name != "row"]
    )
    return keyed_docs.join(
        results.withColumnRenamed("row", join_key), join_key, how
    ).drop(join_key)


def apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the row filtering and text changes of `operator`, returning only the original columns of `docs`.

    Other operator outputs never overwrite those columns. `n_chars`, if present, is recomputed when the text changes.
    """
    transformed = operator(
        docs.select(
            "doc_id",
            "text",
            F.struct("*").withField("text", F.xxhash64("text")).alias("rest"),
        )
    )
    doc_struct = F.col("rest").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = F.xxhash64("text") == F.col("rest.text")
        doc_struct = doc_struct.withField(
            "n_chars", F.when(is_unchanged, F.col("rest.n_chars")).otherwise(length)
        )
    return transformed.select(doc_struct.alias("doc")).select("doc.*")
