"""Tests for graph-based nearest neighbour search, using brute force as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparison import rows_of
from wakehouse.llm.graph_search import search_graph
from wakehouse.llm.nn_descent import build_graph
from wakehouse.session import create_small_dataframe


def embeddings(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "0 AS shard", "'x' AS vector")


def test_recall_on_random_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    clusters = (
        np.repeat(rng.normal(size=(20, 24)), 60, axis=0)
        + rng.normal(size=(1_200, 24)) / 1e4
    )
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(2_000, 24)), clusters, np.ones((1_600, 24))])
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    graph = build_graph(df, degree=12, shard_size=2_000)
    neighbours = rows_of(
        search_graph(graph, df.where("vec_id % 40 = 0"), beam=32, block_size=70)
    )
    assert graph.shards == 2
    assert [row[:2] for row in neighbours] == [
        (query, rank) for query in range(0, 4_800, 40) for rank in range(1, 11)
    ]

    hits = 0
    for query, _, vec_id, score in neighbours:
        distances = np.linalg.norm(vectors - vectors[query], axis=1)
        distances[query] = np.inf
        assert score == pytest.approx(distances[vec_id], rel=1e-12)
        hits += vec_id in np.argsort(distances, kind="stable")[:10]
    assert hits >= 0.97 * len(neighbours)


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    df = embeddings(spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid, 10)])
    neighbours = search_graph(build_graph(df), df.where("vec_id = 0 OR vec_id >= 4"))
    assert rows_of(neighbours) == [(0, 1, 1, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]


def test_preserves_float_type_and_computes_distances_in_double_precision(spark):
    # Squaring these values overflows float32.
    vectors = (
        (np.random.default_rng(2).normal(size=(30, 8)) * 1e30)
        .astype(np.float32)
        .astype(np.float64)
    )
    doubles_df = embeddings(spark, enumerate(vectors.tolist()))
    graph = build_graph(
        doubles_df.selectExpr("vec_id", "CAST(embedding AS array<float>) AS embedding")
    )
    assert dict(graph.nodes.dtypes)["vector"] == "array<float>"
    neighbours = rows_of(search_graph(graph, doubles_df.where("vec_id = 0")))
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    assert [row[2] for row in neighbours] == np.argsort(distances)[1:11].tolist()
    assert [row[3] for row in neighbours] == pytest.approx(
        np.sort(distances)[1:11], rel=1e-12
    )


def test_empty_graph_returns_no_neighbours(spark):
    assert search_graph(
        build_graph(embeddings(spark, [])), embeddings(spark, [(1, [1.0])])
    ).isEmpty()
