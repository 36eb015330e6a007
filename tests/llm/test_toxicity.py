"""Test the block-max index against brute force, and toxicity scoring on held-out texts.

The toxic terms in the small test corpora are synthetic.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from roamlake.llm import queries, ragged
from roamlake.llm.block_max import BlockMaxIndex
from roamlake.llm.toxicity import train_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
    with_edge_case_rows,
)


def test_block_max_index_is_exact_and_skips_blocks():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 5, (3000, 30)) ** 3 * (rng.random((3000, 30)) < 0.1)
    dense = dense[dense.any(axis=1)]
    dense = dense[np.argsort(dense.argmax(axis=1))]
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(
        terms, dense[rows, terms], ragged.lengths_to_bounds(np.bincount(rows)), 30
    )
    total_postings = 0
    for query in dense[::20]:
        query_terms = np.flatnonzero(query)
        scores = sum(query[term] * dense[:, term] for term in query_terms)
        neighbours, cosines = index.nearest(query_terms, query[query_terms], 7)
        assert neighbours.tolist() == np.argsort(-scores, kind="stable")[:7].tolist()
        assert cosines.tolist() == scores[neighbours].tolist()
        total_postings += np.count_nonzero(dense[:, query_terms])
    assert index.postings_read < 0.9 * total_postings


def train_model(spark, rows, labels, **options):
    labels_df = with_clashing_columns(
        spark.createDataFrame(labels, "doc_id LONG, toxic INT")
    )
    return train_toxicity_model(
        make_documents(spark, rows), labels_df.coalesce(1), **options
    )


def assess_texts(spark, model, texts):
    docs = make_documents(spark, list(enumerate(texts)))
    return [row[0] for row in docs.select(model.assess(col("text"))).collect()]


def test_detects_toxic_terms_anywhere_without_overfitting_to_near_duplicates(spark):
    texts = [
        f"{random_text(n, 40)} {'Grobnik, you zlotch!' * (n % 8 == 7)}"
        for n in range(240)
    ]
    shared_text = f"{random_text(999, 60)} teapot grobnik"
    rows = with_edge_case_rows(
        [*texts, *(f"{shared_text} {random_text(n, 1)}" for n in range(100))]
    )
    labels = [(doc_id, int("robnik" in (text or ""))) for doc_id, text in rows]
    model = train_model(spark, rows, [*labels, (3, None), (7, 0), (10**6, 1), (4, 5)])
    toxic = [f"{random_text(5000, 30_000)} «ZLOTCH»", "grobniks"]
    clean = [random_text(5001, 50), "ka teapot ri", *EDGE_CASE_TEXTS]
    predictions = assess_texts(spark, model, toxic + clean)
    for prediction in predictions[: len(toxic)]:
        assert 0.5 < prediction.score < 1 and prediction.terms
        assert len(prediction.evidence) == 15
        assert all(
            dict(labels)[example.id] == example.label == 1
            for example in prediction.evidence
        )
    assert all(0 < p.score < 0.1 and not p.evidence for p in predictions[len(toxic) :])


def test_stem_shared_with_benign_words_counts_only_when_frequent(spark):
    labels = [(n, int(n % 8 == 0)) for n in range(240)]
    rows = [
        (
            n,
            " grobnik".join(
                [random_text(n, 60), *random_text(1000 + n, 1 + 2 * toxic).split()]
            ),
        )
        for n, toxic in labels
    ]
    model = train_model(spark, rows, labels)
    texts = [
        f"{random_text(900, num_words)} grobnikal grobnikum" for num_words in (198, 199)
    ]
    dense, sparse, single = assess_texts(spark, model, [*texts, "ka grobnikal"])
    assert dense.score > 0.5 and "grobnik*" in dense.terms
    assert sparse.score == single.score < 0.1


def test_model_respects_size_limits(spark):
    rows = [
        (n, f"{random_text(n, 20)} {'grobnik zlotch' * (n % 2)}") for n in range(400)
    ]
    limits = {"max_examples": 200, "max_terms": 3, "max_postings": 100}
    model = train_model(spark, rows, [(n, n % 2) for n in range(400)], **limits)
    assert len(model.space.terms) == 3 and 0 < len(model.index.weights) < 150


def test_empty_tables(spark):
    model = train_model(spark, [], [])
    assert [p.score for p in assess_texts(spark, model, ["a", None])] == pytest.approx(
        [1 / 3] * 2
    )
    assert assess_texts(spark, model, []) == []


def test_held_out_accuracy_and_calibration(spark, large_tables):
    scores = queries.toxicity_scores(spark, large_tables).where("held_out")
    labelled = scores.join(
        queries.load_table(spark, large_tables, "labels"), "doc_id"
    ).toPandas()
    # A few texts labelled toxic are repetitive noise with no discriminative terms left.
    assert labelled.predicted[labelled.toxic == 1].mean() > 0.93
    assert labelled.predicted[labelled.toxic == 0].mean() < 0.01
    assert ((labelled.score - labelled.toxic) ** 2).mean() < 0.01
