from dataclasses import astuple
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col

from scoretape.llm import queries, statements
from scoretape.llm.search import CoverTree, DualTreeSearch, quantize, top_inner_products
from scoretape.sources.literals import create_literal_df
from tests.helpers import rows
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def make_clustered_vectors(size, dimensions=6):
    rng = np.random.default_rng(1)
    centres = rng.integers(-200, 200, (20, dimensions))
    return centres[rng.integers(0, 20, size)] + rng.integers(-4, 5, (size, dimensions))


def build_self_search(vectors, n_queries, k):
    ids = np.arange(len(vectors))
    query_tree = CoverTree.build(ids[:n_queries], vectors[:n_queries], leaf=64)
    return DualTreeSearch(query_tree, CoverTree.build(ids, vectors, leaf=32), k)


def brute_force_knn(query_rows, data_rows, k):
    matches = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in data_rows
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return matches


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(900).tolist(),
        np.random.default_rng(2).integers(-1, 2, (600, 3)).tolist() + [[1, 1, 1]] * 300,
        (np.random.default_rng(3).integers(-2, 3, (300, 3)) + 2**30).tolist(),
        [[2**50, 1], *make_clustered_vectors(200, 2).tolist()],
        [[], [0], [3], [-1, 5], [2, 2, 2]],
        [[], [], [], []],
        [[7]],
        [],
    ],
    ids=[
        "clusters",
        "ties and copies",
        "beyond doubles",
        "one giant",
        "ragged",
        "no dimensions",
        "alone",
        "empty",
    ],
)
def test_top_inner_products_match_brute_force(spark, vectors):
    data_rows = list(enumerate(vectors))
    vectors_df = corpus.with_colliding_columns(
        create_literal_df(
            spark, [*data_rows, (None, [9]), (3_000, None)], VECTOR_SCHEMA
        )
    )
    matches_df = top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"),
        vectors_df,
        k=5,
        query_block=200,
        data_block=400,
    )
    assert rows(matches_df) == brute_force_knn(data_rows[::3], data_rows, 5)


def test_duplicate_rows_are_separate_matches(spark):
    vectors_df = create_literal_df(
        spark, [(1, [1]), (1, [1]), (2, [5]), (2, [5]), (3, [4])], VECTOR_SCHEMA
    )
    assert rows(top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 5)) == [
        (1, 1, 2, 5),
        (1, 2, 2, 5),
        (1, 3, 3, 4),
    ]


def test_scores_saturate_on_int64_overflow():
    vectors = np.array([[2**40], [-(2**40)], [2**41], [1]])
    assert build_self_search(vectors, 1, k=3).scores.tolist() == [
        [2**63 - 1, 2**40, 1 - 2**63]
    ]


@pytest.mark.parametrize(
    ("query_block", "data_block"), [(1, 1), (2, 25), (100, 3), (3, 100)]
)
def test_each_pair_is_scored_once_for_any_block_size(spark, query_block, data_block):
    data_rows = [
        (i, vector[: i % 7])
        for i, vector in enumerate(make_clustered_vectors(50).tolist())
    ]
    vectors_df = create_literal_df(spark, data_rows, VECTOR_SCHEMA)
    assert rows(
        top_inner_products(vectors_df, vectors_df, 60, query_block, data_block)
    ) == brute_force_knn(data_rows, data_rows, 60)


@pytest.mark.parametrize("extreme", [127, 128, -128, -129, 2**31, 2**63 - 1, -(2**63)])
def test_tree_serialization_round_trip(extreme):
    tree = CoverTree.build(
        np.array([extreme, 0, 1]), np.array([[extreme, 0], [1, 2], [3, 4]]), leaf=2
    )
    np.testing.assert_equal(
        astuple(CoverTree.from_bytes(tree.to_bytes())), astuple(tree)
    )


def test_serialized_tree_is_much_smaller_than_raw_vectors():
    vectors = make_clustered_vectors(2_000, dimensions=64)
    assert (
        len(CoverTree.build(np.arange(2_000), vectors, leaf=32).to_bytes())
        < vectors.nbytes / 3
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(2_000), make_clustered_vectors(2_000), leaf=8)
    for node in np.flatnonzero(tree.n_children):
        children, members = tree.children(np.array([node])), tree.members(node)
        assert tree.centre[children[0]] == tree.centre[node]
        assert sorted(
            np.concatenate([tree.members(child) for child in children])
        ) == sorted(members)
        assert (
            np.linalg.norm(
                tree.points[members] - tree.points[tree.centre[node]], axis=1
            ).max()
            == tree.radius[node]
        )
        if len(members) > 8:
            centres = tree.points[tree.centre[children]]
            pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(centres), 1)
            ]
            assert pairwise_distances.min() > tree.radius[children].max()


def test_most_pairs_of_clustered_vectors_are_pruned():
    vectors = make_clustered_vectors(10_000)
    search = build_self_search(vectors, 2_000, k=5)
    scores = vectors[:2_000] @ vectors.T
    np.fill_diagonal(scores, -(2**62))
    assert np.array_equal(search.scores, -np.sort(np.partition(-scores, 5)[:, :5]))
    assert search.n_scored < 0.2 * scores.size


@pytest.mark.parametrize("seed", range(40))
def test_pruning_is_exact_for_random_shapes_and_scales(seed):
    rng = np.random.default_rng(seed)
    size = rng.integers(7, 900)
    dimensions = rng.choice([1, 2, 5, 64])
    scale = rng.choice([1, 9, 2**20])
    vectors = (
        rng.integers(-scale, scale + 1, (size, dimensions))
        * rng.integers(0, 4, (size, 1))
        + seed % 3
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -(2**62))
    assert np.array_equal(
        build_self_search(vectors, size, k=5).rows,
        np.argsort(-scores, kind="stable")[:, :5],
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.0039], [], None, [1.0, None], [nan], [-inf], [1e30]]
    embeddings_df = create_literal_df(
        spark, enumerate(vectors), "doc_id int, embedding array<float>"
    )
    quantized = corpus.collect_by_doc_id(
        embeddings_df.withColumn("vector", quantize(col("embedding"))), "vector"
    )
    assert list(quantized.values()) == [[128, -1, 0], [], None, None, None, None, None]


def test_best_matches_query_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.1"]
    corpus.assert_matches_sql(
        queries.best_matches(spark, data_dir), data_dir, statements.BEST_MATCHES_SQL
    )
