import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    brute_force_groups,
    run_sql_definition,
    with_conflicting_columns,
)
from tickloom.llm.embeddings import embedding_groups, find_similar_pairs
from tickloom.llm.groups import summarise_links
from tickloom.llm.queries import embedding_duplicates
from tickloom.operators.tables import create_small_dataframe

SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity(a: list | None, b: list | None) -> float:
    if not (a and b) or len(a) != len(b) or None in a + b or not (any(a) and any(b)):
        return math.nan
    return math.sumprod(
        *([x / norm for x in v] for v in (a, b) for norm in [math.hypot(*v)])
    )


@pytest.mark.parametrize("length", [3, 16, 40, 130])
@pytest.mark.parametrize("threshold", [-0.5, 0.6, 0.95])
def test_early_termination_finds_all_similar_pairs(length, threshold):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(30, length))
    left, right = rng.choice(centroids, (2, 300)) + rng.normal(
        0, 0.23, (2, 300, length)
    )
    basis = np.linalg.qr(rng.normal(size=(length, length))).Q
    actual = [
        pair
        for batch in find_similar_pairs(left, right, basis, threshold)
        for pair in zip(*batch)
    ]
    norms = np.outer(*(np.linalg.norm(side, axis=1) for side in (left, right)))
    assert actual and actual == list(
        zip(*np.nonzero(left @ right.T / norms >= threshold))
    )


def test_groups_match_brute_force_with_many_tiles_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    spectrum = 0.8 ** np.arange(24)
    centroids = rng.normal(size=(12, 24)) * spectrum
    vectors = (
        rng.choice(centroids, 150) + rng.normal(0, 0.2, (150, 24)) * spectrum
    ).tolist()
    vectors += [vectors[0]] * 40 + (
        centroids[1] + rng.normal(0, 1e-9, (60, 24))
    ).tolist()
    chain = [[math.cos(step * 0.3), math.sin(step * 0.3)] for step in range(10)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    vectors += [*chain, *invalid_vectors, [1e300, 0.0], [1e-300, 0.0], [5.0]]
    ids = [*rng.permutation(len(vectors)).tolist(), None, None, 3, 900, 900]
    vectors += [chain[0], [0.0, -1.0], [1.0, 2.0, 3.0], [-1.0, -1.0], [-1.0, -1.0]]

    embeddings = with_conflicting_columns(
        create_small_dataframe(spark, zip(ids, vectors), SCHEMA), "kept"
    )
    results = embedding_groups(embeddings.repartition(3), block_rows=16).collect()
    expected = brute_force_groups(
        ids, vectors, lambda a, b: cosine_similarity(a, b) >= 0.95
    )
    actual = Counter((row.vec_id, (row.n_links, row.component_id)) for row in results)
    assert actual == Counter(zip(ids, expected))
    assert all(row.vec_id == row.component_id for row in results if row.kept)


@pytest.mark.parametrize("block_rows", [4_500, 9_000])
def test_multi_panel_blocks_count_each_link_once(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(3_000, 48)), (3, 1))
    vectors += rng.normal(0, 0.05, vectors.shape)
    embeddings = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = embedding_groups(embeddings, block_rows=block_rows).drop("kept").collect()
    assert sorted(actual) == [(vec_id, 2, vec_id % 3_000) for vec_id in range(9_000)]


def test_summarise_links_reports_each_node_once_across_batches():
    link_batches = np.array([[[3], [4]], [[1], [2]], [[2], [4]], [[1], [3]]])
    summary = summarise_links(
        np.arange(10, 15), np.array([1, 1, 1, 1, 5]), link_batches
    ).to_pydict()
    assert summary == {
        "node": [11, 12, 13, 14],
        "root": [11] * 4,
        "n_links": [2, 6, 6, 2],
    }


def test_cosine_threshold_is_inclusive():
    left = np.array([[3.0, 4.0]])
    right = np.array([[1.0, 0.0], [1.0, -1e-9]])
    assert [
        right_indices.tolist()
        for _, right_indices in find_similar_pairs(left, right, np.eye(2), 0.6)
    ] == [[0]]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(create_small_dataframe(spark, [], SCHEMA)).collect() == []


def test_sample_vectors_match_sql_definition(spark, data_dir):
    expected = run_sql_definition(data_dir, "embedding_duplicates", "embeddings")
    assert_same_rows(embedding_duplicates(spark, data_dir), expected)
