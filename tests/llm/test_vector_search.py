from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import to_multiset
from tillstream.llm import vector_search
from tillstream.llm.cover_tree import CoverTree, dual_tree_search

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, data, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def make_clustered_vectors(seed, num_rows, dim):
    rng = np.random.default_rng(seed)
    return rng.integers(-200, 200, (12, dim))[
        rng.integers(0, 12, num_rows)
    ] + rng.integers(-6, 6, (num_rows, dim))


def search(spark, queries, data, k, **options):
    input_dfs = (spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in (queries, data))
    return to_multiset(
        vector_search.top_inner_products(*input_dfs, k, **options).collect()
    )


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    points = make_clustered_vectors(0, 400, 3).astype(float)
    tree = CoverTree(points)
    for node, radius in enumerate(tree.radii):
        members, children = tree.points_in(np.array([node])), tree.children(
            np.array([node])
        )
        assert np.linalg.norm(
            points[members] - tree.centres[node], axis=1
        ).max() == pytest.approx(radius)
        if radius:
            assert sorted(tree.points_in(children)) == sorted(members)
            assert (tree.centres[children[0]] == tree.centres[node]).all()
            min_separation = min(
                np.linalg.norm(a - b)
                for a, b in combinations(tree.centres[children], 2)
            )
            assert tree.radii[children].max() < min(min_separation, radius)


def test_search_prunes_most_nodes_on_clustered_data(monkeypatch):
    query_tree = CoverTree(make_clustered_vectors(1, 50, 4).astype(float))
    data_tree = CoverTree(make_clustered_vectors(1, 3000, 4).astype(float))
    visited = []
    original_children = data_tree.children
    monkeypatch.setattr(
        data_tree,
        "children",
        lambda nodes: visited.append(original_children(nodes)) or visited[-1],
    )
    assert (
        sum(
            len(group)
            for group, _ in dual_tree_search(
                query_tree, data_tree, 5, np.full(50, -np.inf)
            )
        )
        == 50
    )
    assert sum(map(len, visited)) < 0.15 * 50 * 3000


@pytest.mark.parametrize(("width", "block_rows"), [(2, 16), (16, 100), (5, 4096)])
def test_results_match_brute_force(spark, width, block_rows):
    vectors = make_clustered_vectors(width, 600, width)
    vectors[::3] = vectors[0]
    data = list(enumerate(vectors.tolist()))
    assert search(spark, data[::7], data, 5, block_rows=block_rows) == to_multiset(
        brute_force(data[::7], data, 5)
    )


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2, 0, 1]),
        (2, [3]),
        (3, []),
        (4, [2**31, 1]),
        (5, [2**31, 2]),
        (6, [-1, -1, -1]),
    ]
    data = [*valid_rows, (1, [2, 0, 1]), (2, [9]), (None, [5, 5, 5]), (7, None)]
    higher_dim_query = (8, [1, 1, 1, 1])
    assert search(spark, [*data, higher_dim_query], data, 9) == to_multiset(
        brute_force([*valid_rows, higher_dim_query], valid_rows, 9)
    )
    assert not search(spark, [], data, 5) and not search(spark, data, [], 5)
    assert not search(spark, data[:1], data[:1], 5)


def test_duplicate_vectors_are_capped_before_indexing(spark, monkeypatch):
    indexed_counts = []
    original_index = vector_search._Index
    monkeypatch.setattr(
        vector_search,
        "_Index",
        lambda df, *args: indexed_counts.append(df.count())
        or original_index(df, *args),
    )
    data = [
        (vec_id, [3, 4] if vec_id % 50 else [vec_id, -vec_id]) for vec_id in range(500)
    ]
    assert search(spark, data[::3], data, 5, block_rows=16) == to_multiset(
        brute_force(data[::3], data, 5)
    )
    assert indexed_counts == [10 + 6]


@pytest.mark.parametrize("block_rows", [2, 4096])
def test_ranking_is_exact_for_scores_of_any_magnitude(spark, block_rows):
    large_value = 2**100
    vectors = [
        [1, 1],
        [0, 3],
        [2**40, 0],
        [2**62, 1],
        [2**62, 2],
        [large_value, 1],
        [large_value, 2],
        [large_value, -large_value],
        [-large_value, 5],
    ]
    data = list(enumerate(vectors))
    df = spark.createDataFrame(
        [(vec_id, [*map(float, vector)]) for vec_id, vector in data],
        "vec_id long, x array<float>",
    )
    df = df.withColumn("vector", vector_search.quantize(F.col("x"), scale=1))
    expected = [
        (*fields, score if abs(score) < 2**63 else None)
        for *fields, score in brute_force(data, data, 6)
    ]
    assert to_multiset(
        vector_search.top_inner_products(df, df, 6, block_rows).collect()
    ) == to_multiset(expected)


def test_quantize_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [
        [0.999, -0.001],
        [],
        None,
        [None],
        [1.0, float("nan")],
        [float("-inf")],
        [2.0**127],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    actual = [
        row[0]
        for row in df.select(vector_search.quantize(F.col("embedding"))).collect()
    ]
    assert actual == [[255, -1], [], None, None, None, None, [2**135]]
