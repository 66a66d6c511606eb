"""Check exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from fraudmart.llm.definitions import TOP_INNER_PRODUCTS_SQL
from fraudmart.llm.neighbours import build_index, search_index
from fraudmart.llm.queries import nearest_neighbours, top_inner_products
from fraudmart.llm.top_k import BlockIndex, exact_top_k
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    INVALID_VECTORS,
    run_sql,
    table,
    write_corpus,
)


def test_top_k_matches_brute_force_across_shards_with_many_ties(spark):
    weights = np.random.default_rng(0).integers(-2, 3, (400, 5))
    weights[100:240] = weights[100]
    rows = [(i - 50, row.tolist(), "clash") for i, row in enumerate(weights)]
    edge_case_rows = [(None, [1], ""), (900, None, ""), (901, [1, None], ""), rows[3]]
    vectors = spark.createDataFrame(
        rows + edge_case_rows, "vec_id long, weights array<long>, score string"
    )
    actual = exact_top_k(
        vectors.where("vec_id % 3 = 0"),
        vectors,
        7,
        block_size=8,
        shard_size=90,
        group_size=50,
    )
    expected = []
    for query in range(2, 400, 3):
        scores = sorted(
            (-int(weights[query] @ row), i)
            for i, row in enumerate(weights)
            if i != query
        )
        expected += [
            (query - 50, rank, i - 50, -score)
            for rank, (score, i) in enumerate(scores[:7], 1)
        ]
    assert sorted(map(tuple, actual.collect())) == expected


@pytest.mark.parametrize("scale", [1, 10**7])
def test_pruning_skips_most_blocks_of_ordered_data_with_exact_results(scale):
    rng = np.random.default_rng(1)
    weights = np.repeat(
        rng.integers(-40, 40, (50, 16)), 64, axis=0
    ) * scale + rng.integers(-3, 4, (3200, 16))
    index = BlockIndex(np.arange(3200), weights, 16)
    queries = np.arange(0, 3200, 100)
    actual = index.search(queries, weights[queries], 10, exclude_own=False)
    assert np.array_equal(
        actual[1].reshape(-1, 10),
        np.argsort(-weights[queries] @ weights.T, kind="stable")[:, :10],
    )
    assert index.blocks_scored < 0.1 * len(queries) * 200


def test_top_k_job_matches_reference_sql(spark, small_dir):
    actual = sorted(map(tuple, top_inner_products(spark, small_dir).collect()))
    assert actual == run_sql(small_dir, TOP_INNER_PRODUCTS_SQL)


def test_jobs_return_all_candidates_when_fewer_than_k_and_skip_invalid_vectors(
    spark, tmp_path
):
    rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (2, [1.0]),
        (3, [1.0, 0.0]),
        (4, [0.0, -0.0]),
        (5, [-0.5, 2.0]),
        (6, []),
    ]
    rows += [
        rows[1],
        *((100 * i, vector) for i, vector in enumerate(INVALID_VECTORS, 1)),
    ]
    input_dir = write_corpus(tmp_path, embeddings=rows)
    expected_products = [
        (0, 1, 1, 16384),
        (0, 2, 2, 4096),
        (0, 3, 3, 4096),
        (0, 4, 4, 0),
        (0, 5, 6, 0),
        (0, 6, 5, -2048),
    ]
    assert sorted(top_inner_products(spark, input_dir).collect()) == expected_products
    expected_distances = [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 5, 2.5),
        (0, 4, 1, 5.0),
    ]
    assert sorted(nearest_neighbours(spark, input_dir).collect()) == expected_distances


@pytest.fixture(scope="module")
def points():
    """Return Gaussian noise, tight well-separated clusters, and one vector duplicated across a third of the rows."""
    rng = np.random.default_rng(2)
    clusters = np.repeat(rng.normal(0, 30, (10, 32)), 100, axis=0) + rng.normal(
        0, 0.05, (1000, 32)
    )
    distinct_points = np.vstack([rng.normal(0, 1, (3000, 32)), clusters])
    return rng.permutation(
        np.vstack([distinct_points, np.tile(distinct_points[0], (2000, 1))])
    ).astype(np.float32)


@pytest.fixture(scope="module")
def index(spark, points):
    return build_index(
        spark.createDataFrame(table(EMBEDDINGS_SCHEMA, enumerate(points.tolist()))),
        cell_size=1000,
    )


def test_nn_descent_graph_contains_most_true_neighbours(index, points):
    graph = index.graph.collect()
    assert len(graph) == 4000 and index.members.count() == len(points)
    vectors = np.array([row.vector for row in graph])
    nodes = np.array([row.node for row in graph])
    ground_truth = (
        nodes[np.argsort(np.linalg.norm(vectors - row.vector, axis=1))[1:11]]
        for row in graph[::20]
    )
    assert (
        np.mean(
            [
                np.isin(neighbours, row.links)
                for neighbours, row in zip(ground_truth, graph[::20])
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("indexed", [True, False])
def test_search_reaches_90_percent_recall_with_exact_scores(
    spark, index, points, indexed
):
    query_vectors = (
        points[:150]
        if indexed
        else points[:150]
        + np.random.default_rng(3).normal(0, 0.03, (150, 32)).astype("f4")
    )
    queries = spark.createDataFrame(
        table(EMBEDDINGS_SCHEMA, enumerate(query_vectors.tolist()))
    )
    actual = sorted(search_index(index, queries, 10, exclude_own=indexed).collect())
    distances = np.linalg.norm(query_vectors.astype(float)[:, None] - points, axis=2)
    if indexed:
        np.fill_diagonal(distances, np.inf)
    ground_truth = np.argsort(distances, kind="stable")[:, :10]
    assert [tuple(row[:2]) for row in actual] == [
        (query, rank) for query in range(150) for rank in range(1, 11)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    expected_scores = [distances[row.query_id, row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-12)
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in actual]) >= 0.9
