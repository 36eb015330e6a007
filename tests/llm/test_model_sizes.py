"""Test that models sent to executors stay small. Toxic terms are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col

from roamlake.llm.language_id import SuffixAutomaton
from roamlake.llm.language_model import train_language_model
from roamlake.llm.toxicity import train_toxicity_model
from tests.llm.corpora import make_documents, random_text

LONG_WORD = "grobnik" * 1000


def test_long_word_is_counted_exactly_but_excluded_from_head_vocabulary(spark):
    docs = make_documents(
        spark, [(n, f"{LONG_WORD} {LONG_WORD} ka") for n in range(10)]
    )
    model = train_language_model(docs, iterations=1)
    assert model.vocabulary.words.to_pylist() == ["ka"]
    expected = sum(
        math.log10((count + 0.5) / (40 + 0.5 * 4)) for count in (20, 20, 10, 10)
    )
    scores = model.score(docs).select("n_known", "base_score").collect()
    assert scores == [(4, pytest.approx(expected))] * 10


def test_automaton_scales_with_reference_length_not_alphabet_size():
    reference = bytes(random.Random(0).choices(range(128, 256), k=50_000))
    assert len(SuffixAutomaton.of("aa", reference).edges) < 32 * len(reference)


def test_long_toxic_word_is_detected_by_stems(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(100)]
    docs = make_documents(
        spark, [(n, f"{random_text(n, 60)} {LONG_WORD * toxic}") for n, toxic in labels]
    )
    model = train_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id LONG, toxic INT")
    )
    assert LONG_WORD not in model.space.terms.to_pylist()
    predictions = docs.select(
        "doc_id", (model.assess(col("text"))["score"] >= 0.5).cast("int")
    )
    assert sorted(predictions.collect()) == labels
