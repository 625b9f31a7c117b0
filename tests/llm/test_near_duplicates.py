import random
import string
from itertools import combinations

import numpy as np
import pytest

from scoretape.llm import queries, statements
from scoretape.llm.components import connected_components
from scoretape.llm.near_duplicates import (
    CirculantMinHash,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from scoretape.llm.tables import create_scratch
from scoretape.sources.literals import create_literal_df
from tests.helpers import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_matches_sql,
    documents,
    make_random_text,
    with_colliding_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        if low != high:
            components = {
                node: low if component_id == high else component_id
                for node, component_id in components.items()
            }
    return components


def brute_force_near_duplicates(texts, shingle_size):
    def make_shingles(text):
        words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = list(map(make_shingles, texts))
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    original_words = make_random_text(0, 100).split()

    def make_edited_text(num_edits):
        edit_positions = rng.sample(range(0, 100, 7), num_edits)
        return " ".join(
            f"edit{rng.randrange(2)}" if i in edit_positions else word
            for i, word in enumerate(original_words)
        )

    sliding_window_words = make_random_text(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_edited_text(rng.randrange(2, 6)) for _ in range(200)),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 9)
        ),
        *(
            f"{make_random_text(2, 60)} {make_random_text(100 + i, 4 + i % 30)}"
            for i in range(90)
        ),
        *[make_random_text(3, 30)] * 150,
        *(make_random_text(4, num_words) for num_words in (43, 35)),
        *(make_random_text(5, num_words) for num_words in (44, 35)),
        *(make_random_text(6, num_words) for num_words in (60_000, 59_000)),
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=4, tile_shingles=3_000)
    )
    assert rows(clusters_df) == brute_force_near_duplicates(texts, 4)


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (make_random_text(seed, 20) for seed in range(3))
    entries = [
        (None, a),
        (None, a),
        (5, a),
        (5, a),
        (6, a),
        (7, a),
        (7, b),
        (8, b),
        (9, c),
        (9, c),
        (10, None),
    ]
    docs_df = with_colliding_columns(create_literal_df(spark, entries, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (None, a),
        (None, a),
        (5, a),
        (9, c),
        (10, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        data_dir,
        statements.NEAR_DUPLICATES_SQL,
    )


def test_minhash_signature_derives_from_two_permutations():
    minhash = CirculantMinHash(12, seed=1, universe=50)
    shingles = np.array([3, 49, 70], np.uint64)
    assert sorted(minhash.scatter) == sorted(minhash.ranks) == list(range(50))
    expected = [
        np.roll(minhash.ranks, -shift)[minhash.scatter[[3, 49, 20]]].min()
        for shift in range(12)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash(4_000, seed=0)
    shingles = np.random.default_rng(0).integers(0, 2**63, 3_000, np.uint64)
    assert np.mean(
        minhash.signature(shingles[:2_700]) == minhash.signature(shingles[300:])
    ) == pytest.approx(0.8, 0.04)


@pytest.mark.parametrize("links_at_once", [20, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_at_once):
    rng = random.Random(2)
    path = rng.sample(range(-50, 50), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(700, 900)), (5, 5)]
    edges += [tuple(rng.sample(range(100, 400), 2)) for _ in range(150)]
    with create_scratch(spark) as scratch:
        actual = rows(
            connected_components(
                create_literal_df(spark, edges * 2, "a bigint, b bigint"),
                scratch,
                links_at_once,
            )
        )
    assert dict(actual) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
