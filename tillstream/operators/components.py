"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import union_all
from tillstream.operators.skew import lookup
from tillstream.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for every non-root node, where the root is the smallest node in its component.

    Edges must be `(low, high)` with `low < high`. Each iteration attaches every node to its smallest neighbour
    and contracts the resulting trees to single nodes. The number of nodes that still have edges at least halves
    every two iterations, so even a long chain converges quickly, and a dense graph collapses in the first.
    Each iteration is materialized to truncate lineage.
    """
    forests = [
        edges.limit(0).select(F.col("high").alias("node"), F.col("low").alias("root"))
    ]
    while not edges.isEmpty():
        forest = _compress_paths(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        forests.append(forest)
        relabelled = _replace_with_parent(
            _replace_with_parent(edges, "low", forest), "high", forest
        ).filter(F.col("low") != F.col("high"))
        contracted_edges = relabelled.select(
            F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
        )
        edges = materialize(contracted_edges.distinct(), "edges")
    return _compress_paths(union_all(forests)) if len(forests) > 2 else forests[-1]


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at its root using pointer jumping. Each iteration halves the tree depth."""
    while True:
        forest = materialize(forest, "forest")
        with_grandparent = _with_parent(forest, "root", forest)
        if with_grandparent.dropna(subset="_target").isEmpty():
            return forest
        forest = with_grandparent.select(
            "node", F.coalesce("_target", "root").alias("root")
        )


def _replace_with_parent(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace the node in `column` with its parent, if it has one."""
    return (
        _with_parent(df, column, forest)
        .withColumn(column, F.coalesce("_target", column))
        .select(*df.columns)
    )


def _with_parent(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Add the parent of the node in `column` as `_target`. The root of a very large tree can skew the join key."""
    parents = forest.select(F.col("node").alias(column), F.col("root").alias("_target"))
    return lookup(
        df,
        parents,
        [column],
        df.columns,
        "left",
        F.octet_length(F.concat_ws("", column, "_target")),
    )
