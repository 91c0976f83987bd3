"""Exact maximum inner product search over integer vectors, using cover trees on both queries and data.

The top level of the data tree is distributed: vectors are partitioned into cells around sampled centres, and each
cell is split into blocks of bounded size. A query first searches one block of its nearest cell to get a lower bound
on its scores, then probes only the cells whose covering radius allows them to reach that bound. Each task takes one
query block and one data block, builds a cover tree on each, and prunes node pairs. Ties go to the smaller id, so
only the first few duplicates of a vector can appear in any result, and only those are indexed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm import batches
from tillstream.llm.cover_tree import ROUNDING_TOLERANCE, CoverTree, dual_tree_search
from tillstream.operators.frames import literal_array
from tillstream.operators.ordered import top_n_per_group
from tillstream.workspace import ScratchSpace, get_parallelism

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

_MATCHES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()),
        "terms": pa.list_(pa.float64()),
    }
)
# Maximum total number of components across all cell centres, which are sent to every task.
_CENTRE_NUMBERS = 1 << 18
_ROUTING_BYTES = 1 << 19
# Squared norm at which distances overflow a double. No vector of finite 32-bit floats comes near it.
_INFINITE_SQUARE = 1e300
# Every integer below this is exactly representable as a double, and every double above it is an integer.
_MAX_EXACT_DOUBLE_INT = 2.0**53


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each 32-bit component `x` to `floor(scale * x)`, stored as a double to avoid overflow.

    The result is null if the embedding is null or has a null or non-finite component.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    quantized = F.transform(
        scaled,
        lambda x: F.when(
            F.abs(x) < _MAX_EXACT_DOUBLE_INT, F.floor(x).cast("double")
        ).otherwise(x),
    )
    return F.when(squared_norm < _INFINITE_SQUARE, quantized)


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top `k` matches in `data`, excluding its own id, as `query_id, rank, vec_id, score`.

    Both inputs have a long `vec_id` and a `vector` from `quantize`. Rows where either is null are dropped. Duplicate
    ids keep their smallest vector. Shorter vectors are zero-padded. Ties go to the smaller id, and a query with
    fewer than `k` candidates returns all of them. `block_rows` does not affect the result.
    A score that overflows 64 bits is null but still ranked exactly. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with ScratchSpace(data.sparkSession) as scratch:
        # Keep k + 1 copies, because one of them may be the query's own row.
        first_copies = top_n_per_group(
            _deduplicate_vectors(data), ["vector"], [F.col("vec_id")], k + 1
        ).drop("position")
        queries, data = (
            scratch.keep(df, "vectors")
            for df in (_deduplicate_vectors(queries), first_copies)
        )
        row_count, dim = data.agg(
            F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
        ).first()
        if not row_count:
            return data.sparkSession.createDataFrame([], RESULT_SCHEMA)
        index = _Index(
            data,
            min(row_count // block_rows, _CENTRE_NUMBERS // dim) or 1,
            dim,
            block_rows,
            scratch,
        )

        initial_probes = queries.withColumns(
            {"floor": F.lit(-np.inf), "cells": F.array(index.nearest_cell("vector"))}
        )
        initial_matches = index.search(
            scratch.keep(initial_probes, "visits"), k, whole_cells=False
        ).groupBy("query_id")
        lower_bounds = initial_matches.agg(
            F.when(F.count("*") == k, F.min(F.col("terms")[0])).alias("floor")
        )
        with_bounds = queries.join(
            lower_bounds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
        )
        probes = with_bounds.fillna({"floor": -np.inf}).withColumn(
            "cells", index.cells_in_reach("vector", "floor")
        )
        matches = index.search(scratch.keep(probes, "visits"), k, whole_cells=True)

        top_k = top_n_per_group(
            matches, ["query_id"], [F.desc("terms"), F.col("vec_id")], k
        )
        return scratch.result(
            top_k.select(
                "query_id", F.col("position").alias("rank"), "vec_id", "score"
            ),
            "neighbours",
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    ).dropna()
    return non_null.groupBy("vec_id").agg(F.min("vector").alias("vector"))


class _Index:
    """Data vectors partitioned into cells by nearest centre. Only centres, radii and counts reach the driver."""

    def __init__(
        self,
        data: DataFrame,
        cells: int,
        dim: int,
        block_rows: int,
        scratch: ScratchSpace,
    ):
        sample = data.orderBy(F.xxhash64("vec_id")).limit(cells).toArrow()
        centres = np.unique(
            _to_padded_matrix(sample["vector"].combine_chunks(), dim), axis=0
        )
        self._width, self._block_rows = dim, block_rows
        self._place = batches.batch_udf(
            lambda: partial(_place, centres),
            "cell long, distance double",
            _ROUTING_BYTES,
        )
        assigned = data.withColumn("place", self._place("vector")).select(
            "vec_id", "vector", "place.*"
        )
        self._data = scratch.keep(assigned, "cells")

        self._blocks = np.ones(len(centres), int)
        radii = np.zeros(len(centres))
        for cell, row_count, radius in (
            self._data.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            self._blocks[cell], radii[cell] = -(-row_count // block_rows), radius
        self.cells_in_reach = batches.batch_udf(
            lambda: partial(_candidate_cells, centres, radii),
            "array<long>",
            _ROUTING_BYTES,
        )

    def nearest_cell(self, vector_col: str) -> Column:
        """Return the cell whose centre is nearest to the vector."""
        return self._place(vector_col)["cell"]

    def search(self, queries: DataFrame, k: int, whole_cells: bool) -> DataFrame:
        """Return each query's top `k` matches per block, using its `floor` as a lower bound on the score.

        Searches every block of the query's `cells` if `whole_cells` is set, otherwise one block per cell.
        """
        probes = queries.select(
            "vec_id", "vector", "floor", F.explode("cells").alias("cell")
        )
        query_blocks = np.zeros_like(self._blocks)
        for cell, query_count in probes.groupBy("cell").count().collect():
            query_blocks[cell] = -(
                -query_count
                // (self._block_rows * (1 if whole_cells else self._blocks[cell]))
            )

        data_blocks, query_blocks = (
            literal_array(counts.tolist(), "long")[F.col("cell")]
            for counts in (self._blocks, query_blocks)
        )
        data_block_id = F.pmod(F.hash("vec_id"), data_blocks)
        query_block_id = F.pmod(F.xxhash64("vec_id"), query_blocks)
        probes = probes.withColumn("team", query_block_id).withColumn(
            "block", _explode_range(data_blocks) if whole_cells else data_block_id
        )
        candidates = (
            self._data.where(query_blocks > 0)
            .withColumn("block", data_block_id)
            .withColumn("team", _explode_range(query_blocks))
        )

        tile_keys = ["cell", "block", "team"]
        num_partitions = get_parallelism(queries.sparkSession)
        probes, candidates = (
            df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (probes, candidates)
        )
        dim = self._width
        return probes.cogroup(candidates).applyInArrow(
            lambda query_table, data_table: _search_tile(
                query_table, data_table, dim, k
            ),
            from_arrow_schema(_MATCHES_SCHEMA),
        )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond `dim` would only be multiplied by zero and are dropped."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, np.newaxis]] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :dim]


def _place(centres: np.ndarray, vectors: pa.ListArray) -> pa.Array:
    points = _to_padded_matrix(vectors, centres.shape[1])
    cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return batches.records(
        cell=cell, distance=np.linalg.norm(points - centres[cell], axis=1)
    )


def _candidate_cells(
    centres: np.ndarray, radii: np.ndarray, vectors: pa.ListArray, floors: pa.Array
) -> pa.Array:
    points = _to_padded_matrix(vectors, centres.shape[1])
    padded_radii = radii + ROUNDING_TOLERANCE * (
        radii + np.linalg.norm(centres, axis=1)
    )
    upper_bounds = points @ centres.T + np.outer(
        np.linalg.norm(points, axis=1), padded_radii
    )
    query_idx, cell_idx = np.nonzero(upper_bounds >= floors.to_numpy()[:, np.newaxis])
    return batches.lists_from_group_indices(cell_idx, query_idx, len(vectors))


def _search_tile(
    query_table: pa.Table, data_table: pa.Table, dim: int, k: int
) -> pa.Table:
    queries, data = (
        _to_padded_matrix(table["vector"].combine_chunks(), dim)
        for table in (query_table, data_table)
    )
    query_ids = query_table["vec_id"].to_numpy()
    data_ids = data_table["vec_id"].to_numpy()
    trees = [
        CoverTree(points) for points in (queries, data) if len(queries) and len(data)
    ]
    matches = []
    # Search for k + 1 matches, because one of them may be the query's own row.
    for group, candidates in (
        dual_tree_search(*trees, k + 1, query_table["floor"].to_numpy())
        if trees
        else ()
    ):
        candidates = candidates[np.argsort(data_ids[candidates])]
        scores = _exact_scores(data[candidates], queries[group[0]])
        top_matches = [
            _to_search_result(data_ids[candidates[i]], int(scores[i]))
            for i in np.argsort(-scores, kind="stable")[: k + 1]
        ]
        for query_id in query_ids[group]:
            matches += [
                {"query_id": query_id, **match}
                for match in top_matches
                if match["vec_id"] != query_id
            ][:k]
    return pa.Table.from_pylist(matches, _MATCHES_SCHEMA)


def _exact_scores(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products, falling back to Python integers where a double could lose precision."""
    scores = points @ query
    may_be_inexact = np.abs(points) @ np.abs(query) >= _MAX_EXACT_DOUBLE_INT
    if may_be_inexact.any():
        to_int = np.frompyfunc(int, 1, 1)
        scores = to_int(scores)
        scores[may_be_inexact] = to_int(points[may_be_inexact]) @ to_int(query)
    return scores


def _to_search_result(vec_id: int, score: int) -> dict[str, object]:
    return {
        "vec_id": vec_id,
        "score": score if -(2**63) <= score < 2**63 else None,
        "terms": _score_sort_key(score),
    }


def _score_sort_key(score: int) -> list[float]:
    """Return doubles of decreasing magnitude that sum to `score`, ending in 0. These lists sort in score order."""
    return (
        [float(score), *_score_sort_key(score - int(float(score)))] if score else [0.0]
    )
