import runpy

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, documents
from tests.sql_check import assert_matches_sql
from tillstream.llm import (
    jaccard_join,
    line_dedup,
    packing,
    personal_data,
    queries,
    repetition,
    sharding,
    substring_dedup,
)

QUERIES_WITH_SQL = [
    queries.shared_lines_removed,
    queries.near_duplicate_components,
    queries.nearest_embeddings,
]
ONE_ROW_PER_SHORT_DOCUMENT = [
    queries.document_languages,
    queries.repetition_verdicts,
    queries.document_shards,
    queries.shared_lines_removed,
    queries.near_duplicate_components,
    queries.personal_data_spans,
    queries.sentence_piece_ids,
    queries.repeated_passages_removed,
    queries.packed_pieces,
]
INTERNAL_COLUMN_NAMES = [
    "row",
    "_row",
    "fields",
    "key",
    "size",
    "node",
    "range",
    "lane",
    "RANK",
    "verdict",
    "count",
    "a.b",
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir).toArrow(), query, sample_dir)


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], EDGE_CASE_DOCUMENTS], ids=["empty", "null", "odd"]
)
def test_queries_return_one_row_per_document_for_edge_cases(spark, tmp_path, rows):
    labelled_df = documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") < -5, "en")
    )
    labelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    for query in ONE_ROW_PER_SHORT_DOCUMENT:
        assert to_multiset(
            row[:1] for row in query(spark, str(tmp_path)).collect()
        ) == to_multiset(row[:1] for row in rows), query


@pytest.mark.parametrize(
    ("operator", "result"),
    [
        (repetition.judge, "kept"),
        (
            lambda docs: sharding.assign_shards(
                docs, F.col("text"), F.length("text"), 2
            ),
            "shard",
        ),
        (line_dedup.drop_shared_lines, "dropped_lines"),
        (jaccard_join.find_components, "component_id"),
        (personal_data.sanitise, "spans"),
        (substring_dedup.remove_repeats, "kept"),
        (
            lambda docs: packing.pack(
                docs.withColumns({"start": F.lit(0), "length": F.lit(1)})
            ),
            "offset",
        ),
    ],
)
def test_extra_columns_pass_through_unless_overwritten_by_output(
    spark, operator, result
):
    docs = documents(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, result]}
    )
    output_df = operator(docs)
    assert len(set(output_df.columns)) == len(output_df.columns)
    assert to_multiset(
        (row[result] != "mine", *(row[name] for name in INTERNAL_COLUMN_NAMES))
        for row in output_df.collect()
    ) == {(True, *["mine"] * len(INTERNAL_COLUMN_NAMES)): len(EDGE_CASE_DOCUMENTS)}


def test_query_runs_from_cli(spark, tmp_path, monkeypatch):
    documents(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        "sys.argv",
        [
            "llm",
            "repetition_verdicts",
            f"--data={tmp_path}",
            f"--output={tmp_path}/out",
        ],
    )
    runpy.run_module("tillstream.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(EDGE_CASE_DOCUMENTS)
