"""Test the subspace join for embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from roamlake.llm import queries
from roamlake.llm.embedding_dedup import cluster_embeddings
from tests.llm.corpora import with_clashing_columns


def collect_embedding_groups(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")
    vectors = with_clashing_columns(df.coalesce(2))
    return sorted(cluster_embeddings(vectors, label_col="label", **options).collect())


def brute_force_groups(
    points: np.ndarray, labels: np.ndarray, min_cosine: float
) -> list[tuple]:
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    edges = (normalized @ normalized.T >= min_cosine) & (labels[:, None] == labels)
    groups = np.arange(len(points))
    while not np.array_equal(
        updated := np.where(edges, groups, len(points)).min(axis=1), groups
    ):
        groups = updated
    return [
        (n, edges[n].sum() - 1, group, group == n) for n, group in enumerate(groups)
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "rows_per_strip"),
    [(64, 0.93, 4096), (19, 0.93, 60), (3, 0.999, 16)],
)
def test_finds_each_similar_pair_exactly_once(
    spark, dimensions, min_cosine, rows_per_strip
):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(40, dimensions))[
        np.maximum(rng.integers(-20, 40, 600), 0)
    ]
    points = centres + rng.normal(size=centres.shape) * math.sqrt(
        1.2 * (1 - min_cosine)
    )
    points[500:] = points[rng.integers(0, 3, 100)]
    labels = (rng.random(600) < 0.2).astype(int)
    rows = list(zip(range(600), points.tolist(), labels.tolist()))
    actual = collect_embedding_groups(
        spark, rows, min_cosine=min_cosine, rows_per_strip=rows_per_strip
    )
    assert actual == brute_force_groups(points, labels, min_cosine)


def test_edge_case_rows_form_singleton_clusters(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate([*invalid, [1.0, 1.0, 0.0]], 10)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 1)]
    similar = [(-1, [1.0, 1.0], 0), (2, [1e200, 1e200], 0), (3, [1e-200, 1e-200], 0)]
    actual = collect_embedding_groups(
        spark, [*rows, *similar, similar[0], (None, [1.0, 1.0], 0)]
    )
    assert actual[:3] == [(-1, 2, -1, True), (2, 2, -1, False), (3, 2, -1, False)]
    assert actual[3:] == [(n, 0, n, True) for n, _, _ in rows]


def test_empty_input_returns_no_rows(spark):
    assert collect_embedding_groups(spark, []) == []


def test_sample_embedding_clusters_match_brute_force(spark, sample_tables):
    vectors = queries.load_table(spark, sample_tables, "embeddings")
    _, points, labels = zip(*sorted(vectors.collect()))
    actual = sorted(queries.embedding_duplicates(spark, sample_tables).collect())
    assert actual == brute_force_groups(np.array(points), np.array(labels), 0.93)
