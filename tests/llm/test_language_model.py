"""Test the HMM language model against path enumeration, unigram counts and held-out texts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from roamlake.llm import queries, ragged
from roamlake.llm.language_model import train_language_model
from roamlake.llm.markov import HiddenMarkovModel
from tests.llm.corpora import (
    make_documents,
    split_words,
    random_text,
    with_edge_case_rows,
)


def test_forward_backward_matches_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    hmm = HiddenMarkovModel.from_counts(rng.random((1 + 3 + 4, 3)), np.full(4, 0.25))
    sequences = [[2], [0, 1, 3, 3, 2], [], [1, 0, 0]]
    counts, log_likelihoods = hmm.no_counts(), []
    for sequence in filter(None, sequences):
        sequence_counts, total = hmm.no_counts(), 0.0
        for path in map(np.array, product(range(3), repeat=len(sequence))):
            transitions = hmm.moves[path[:-1], path[1:]]
            emissions = hmm.emissions[path, sequence]
            weight = hmm.start[path[0]] * transitions.prod() * emissions.prod()
            row_indices = [0, *(1 + path[:-1]), *(4 + np.array(sequence))]
            np.add.at(sequence_counts, (row_indices, [*path, *path]), weight)
            total += weight
        counts += sequence_counts / total
        log_likelihoods.append(math.log10(total))
    flat = np.array(sum(sequences, [])), ragged.lengths_to_bounds(
        [len(s) for s in sequences]
    )
    assert hmm.expected_counts(*flat) == pytest.approx(counts, abs=1e-5)
    assert hmm.log10_likelihoods(*flat) == pytest.approx(
        np.insert(log_likelihoods, 2, 0)
    )


def expected_base_scores(train_texts: list, rows: list) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scored = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        scored.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return scored


def assert_base_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda r: repr(tuple(r[:3]))) for rows in (actual, expected)
    )
    assert [tuple(row[:3]) for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def test_scores_are_independent_of_head_vocabulary_size(spark):
    rare_text = " ".join(f"rare{n % 300}" for n in range(500))
    rows = with_edge_case_rows(
        [random_text(0, 30_000, "ka ri"), rare_text, "rare7 KA unseen unseen"]
    )
    train_rows = [row for row in rows if row[0] != 2]
    corpus = make_documents(spark, train_rows)
    scores = []
    for head_words in (20, 10_000):
        model = train_language_model(corpus, iterations=1, head_words=head_words)
        actual = model.score(make_documents(spark, rows)).collect()
        assert len(model.vocabulary.words) <= head_words
        assert_base_scores(
            actual, expected_base_scores([text for _, text in train_rows], rows)
        )
        assert all(-math.inf < row.score < 0 for row in actual)
        scores.append(sorted(row.score for row in actual))
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_empty_tables(spark):
    model = train_language_model(make_documents(spark, []), iterations=1)
    rows = [(1, "a b"), (2, None)]
    assert_base_scores(
        model.score(make_documents(spark, rows)).collect(),
        expected_base_scores([], rows),
    )
    assert model.score(make_documents(spark, [])).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_tables):
    texts = dict(
        queries.load_table(spark, sample_tables).select("doc_id", "text").collect()
    )
    actual = queries.language_model_scores(spark, sample_tables).collect()
    train_texts = [texts[row.doc_id] for row in actual if not row.held_out]
    assert_base_scores(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual],
        expected_base_scores(train_texts, texts.items()),
    )
    assert actual[0].train_tokens == sum(
        row.n_tokens for row in actual if not row.held_out
    )
    held_out = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2
