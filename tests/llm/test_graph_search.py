"""Test nearest-neighbour graph construction and search against brute-force k-NN."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import GroupedData

from roamlake.llm import neighbour_graph, queries
from roamlake.llm.graph_search import search_graph
from roamlake.llm.neighbour_graph import build_neighbour_graph
from tests.llm.corpora import with_clashing_columns


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>")
    return with_clashing_columns(df.coalesce(2))


def brute_force_knn(vectors: dict, query_ids, k=10) -> list[tuple]:
    rows = []
    for query in query_ids:
        ranked = sorted(
            (math.dist(vectors[query], v), n) for n, v in vectors.items() if n != query
        )
        rows += [
            (query, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], 1)
        ]
    return rows


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(e[0], e[2]) for e in expected}
    ) / len(expected)


def test_nn_descent_and_unindexed_queries_meet_recall_targets(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "FIRST_GROUP_SIZE", 24)
    points = np.random.default_rng(0).normal(size=(1230, 6)).tolist()
    indexed = dict(enumerate(points[:1200]))
    vectors = table(spark, list(indexed.items()))
    graph = build_neighbour_graph(vectors, degree=12, settled_share=0.8)
    neighbours = dict(graph.nodes.select("node", "members").collect())
    assert set(neighbours) == set(indexed)
    edges = [
        (node, 0, member) for node, members in neighbours.items() for member in members
    ]
    assert recall(edges, brute_force_knn(indexed, range(100), k=5)) > 0.95

    unindexed = list(enumerate(points))[1200:]
    result = search_graph(graph, table(spark, unindexed), beam=16, min_recall=0.9)
    expected = [
        row
        for n, vector in unindexed
        for row in brute_force_knn({**indexed, n: vector}, [n])
    ]
    assert result.recall == recall(result.neighbours.collect(), expected) >= 0.9
    assert result.beam <= 32


def test_handles_invalid_rows_duplicates_and_ties(spark):
    valid = {n: [1.0, 1.0] for n in range(100, 400)}
    valid |= {-7: [2.0, 1.0], 2: [2.0, 2.0], 3: [3.0, 1.0], 2**62: [1e30, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (2, [2.0, 2.0]),
        (None, [2.0, 1.0]),
    ]
    vectors = table(spark, rows)
    actual = search_graph(build_neighbour_graph(vectors), vectors).neighbours.collect()
    expected = sorted(brute_force_knn(valid, valid))
    assert sorted(row[:3] for row in actual) == [row[:3] for row in expected]
    assert [row[3] for row in sorted(actual)] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [3.0])]])
def test_tables_with_fewer_than_k_rows(spark, rows):
    vectors = table(spark, rows)
    actual = search_graph(build_neighbour_graph(vectors), vectors).neighbours.collect()
    assert sorted(actual) == brute_force_knn(dict(rows), dict(rows))


def test_recall_on_sample_embeddings(spark, large_tables):
    vectors = queries.load_table(spark, large_tables, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(vectors.collect())
    actual = queries.nearest_embeddings(spark, large_tables).collect()
    expected = brute_force_knn(vectors, [n for n in vectors if n % 100 == 0])
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )


def test_multi_block_graph_does_not_replicate_vectors_per_query(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "NUMBERS_PER_BLOCK", 20_000)
    monkeypatch.setattr(neighbour_graph, "MIN_BLOCKS", 2)
    monkeypatch.setattr(neighbour_graph, "FIRST_GROUP_SIZE", 16)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(700, 4)) @ rng.normal(size=(4, 32))
    indexed = {(n - 350) * 2**40: point for n, point in enumerate(points.tolist())}
    vector_inputs, cogroup = [], GroupedData.cogroup

    def cogroup_spy(*sides):
        vector_inputs.extend(side._df for side in sides if "vector" in side._df.columns)
        return cogroup(*sides)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    graph = build_neighbour_graph(table(spark, list(indexed.items())), degree=8)
    query_rows = list(indexed.items())[::50]
    actual = search_graph(graph, table(spark, query_rows), beam=32).neighbours.collect()
    assert recall(actual, brute_force_knn(indexed, dict(query_rows))) >= 0.95
    assert max(df.count() for df in vector_inputs) == len(indexed)
