"""Test near-duplicate embedding detection against the full cosine similarity matrix."""

import numpy as np

from callyield.llm import queries
from callyield.llm.embedding_duplicates import find_embedding_duplicates
from tests.llm.support import (
    brute_force_components,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.builders import make_df
from tests.support.compare import assert_rows_equal, collect_rows


def make_embeddings_df(spark, vectors):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", vectors)
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicates(vectors: list[tuple]) -> list[tuple]:
    ids = [vec_id for vec_id, _ in vectors]
    matrix = unit(np.array([vector for _, vector in vectors]))
    adjacency = (matrix @ matrix.T >= 0.9).tolist()
    roots = brute_force_components(
        {vec_id: row for row, vec_id in enumerate(ids)}, lambda a, b: adjacency[a][b]
    )
    return [
        (vec_id, sum(links) - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, links in zip(ids, adjacency)
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_duplicates(
        read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    )
    assert_rows_equal(queries.near_duplicate_embeddings(spark, sample_dir), expected)


def test_tiled_dense_cluster_counts_each_link_once(without_broadcasts):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + 0.03 * rng.normal(size=(200, 32))
    matrix = np.vstack(
        [rng.normal(size=(300, 32)), cluster, cluster[:1].repeat(50, axis=0)]
    )
    vectors = list(enumerate(matrix.tolist()))
    result_df = find_embedding_duplicates(
        make_embeddings_df(without_broadcasts, vectors), leaf_size=32
    )
    assert_rows_equal(result_df, brute_force_duplicates(vectors))


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng, n_pairs = np.random.default_rng(2), 1_000
    anchors, orthogonal = map(unit, rng.normal(size=(2, 2 * n_pairs, 64)))
    orthogonal = unit(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.repeat([0.9 + 1e-9, 0.9 - 1e-9], n_pairs)[:, None]
    matrix = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    n_links = dict(
        collect_rows(
            find_embedding_duplicates(embeddings_df, leaf_size=128), "vec_id", "n_links"
        )
    )
    assert np.mean([n_links[n] == 1 for n in range(n_pairs)]) >= 0.98
    assert not any(n_links[n] for n in range(n_pairs, 2 * n_pairs))


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [(20, [1e300, 1e300]), (21, [1e-320, 1e-320]), (22, [1.0, 1.0, 1.0])]
    duplicate_id_rows = [
        (30, [1.0, -1.0]),
        (30, [1.0, -1.0]),
        (None, [2.0, -2.0]),
        (None, [-1.0, 0.0]),
    ]
    assert_rows_equal(
        find_embedding_duplicates(
            make_embeddings_df(
                spark, [*enumerate(invalid_vectors), *valid_rows, *duplicate_id_rows]
            )
        ),
        [
            *((n, 0, n, True) for n in range(len(invalid_vectors))),
            *((20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)),
            *(
                (30, 2, 30, True),
                (30, 2, 30, True),
                (None, 2, 30, False),
                (None, 0, None, True),
            ),
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()
