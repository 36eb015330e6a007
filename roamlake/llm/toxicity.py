"""k-nearest-neighbour toxicity scoring that returns the labelled neighbours as evidence.

Texts are represented as TF-IDF vectors over the terms (words and stems) associated with the label.
Without this feature selection, topic and boilerplate terms would outweigh a few insults. Exact
nearest neighbours by cosine similarity are retrieved from a block-max inverted index and combined
in a distance-weighted vote. A logistic regression fitted on leave-one-out votes calibrates the vote
to a probability, with a separate slope for votes based on a single word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from roamlake.llm import ragged
from roamlake.llm.block_max import BlockMaxIndex
from roamlake.llm.frames import column, select_id_and_text
from roamlake.operators.ranking import first_per_group
from roamlake.sources.scratch import materialize, materialize_and_measure

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Longer words contribute only their stems, so the model's size in bytes is also bounded.
MAX_TERM_LENGTH = 128
MIN_ODDS_RATIO = 30
MIN_RECURRING_ODDS_RATIO = 15
# A term's log-likelihood ratio must exceed log(number of examples) by this margin.
SIGNIFICANCE_MARGIN = 3.0
# A term is recurring if it occurs at least twice in a text, and at least once per this many words.
WORDS_PER_RECURRENCE = 100
# Weight of the prior "clean" vote applied to every text.
PRIOR_VOTE = 0.01

_PUNCTUATION = " ¡«»¿–—‘’‚“”„…"
_NUM_MINHASHES = 7
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class TermSpace:
    """The selected terms, their IDF weights, and a mask of those that count only when recurring."""

    terms: pa.Array
    idf: np.ndarray
    must_recur: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return L2-normalised (1 + ln tf) * idf sparse vectors as term ids, weights and bounds.

        A fourth array flags texts in which more than one word matches a selected term.
        """
        vocabulary, word_ids, word_bounds = _tokenize_words(texts)
        term_id_matrix = _to_term_id_matrix(
            pc.index_in(_extract_terms(vocabulary), self.terms)
        )
        match_positions = np.flatnonzero((term_id_matrix >= 0).any(axis=0)[word_ids])
        match_rows = np.searchsorted(word_bounds, match_positions, side="right") - 1
        row_indices, term_ids, counts = _term_frequencies(
            term_id_matrix, word_ids[match_positions], match_rows
        )
        mask = ~self.must_recur[term_ids] | _is_recurring(
            counts, np.diff(word_bounds)[row_indices]
        )
        row_indices = row_indices[mask]
        term_ids = term_ids[mask]
        counts = counts[mask]
        bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        weights /= np.sqrt(ragged.reduce_sequences(weights**2, bounds))[row_indices]
        return (
            term_ids,
            weights,
            bounds,
            np.bincount(match_rows, minlength=len(texts)) > 1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """k-NN classifier: indexed examples, their ids and labels, and calibration coefficients."""

    space: TermSpace
    index: BlockMaxIndex
    ids: pa.Array
    id_type: str
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray | None = None

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score``, matched ``terms`` and nearest neighbours (``evidence``).

        The result depends only on the full text. Texts that are null, empty or contain no selected
        terms have no evidence and receive the baseline score calibrated on such examples.
        """
        evidence_type = f"STRUCT<id: {self.id_type}, label: INT, cosine: DOUBLE>"

        @arrow_udf(
            f"score DOUBLE, terms ARRAY<STRING>, evidence ARRAY<{evidence_type}>"
        )
        def assess_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for block in ragged.block_slices(batch):
                    yield self._assessed(batch[block])

        return assess_toxicity(text.cast("string"))

    def vote(self, neighbour_indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the toxic vote share, weighting each neighbour by its cosine similarity ** 4."""
        weights = similarities**4
        return weights @ self.labels[neighbour_indices] / (weights.sum() + PRIOR_VOTE)

    def _assessed(self, texts: pa.Array) -> pa.Array:
        term_ids, weights, bounds, is_multi_match = self.space.vectors(texts)
        votes = np.zeros(len(texts))
        neighbour_counts = np.zeros(len(texts), np.int64)
        knn_results = [(np.zeros(0, np.int64), np.zeros(0))]
        for row in np.flatnonzero(np.diff(bounds)):
            span = slice(bounds[row], bounds[row + 1])
            knn_results.append(
                self.index.nearest(term_ids[span], weights[span], self.neighbours)
            )
            votes[row], neighbour_counts[row] = self.vote(*knn_results[-1]), len(
                knn_results[-1][0]
            )
        neighbour_indices, similarities = map(np.concatenate, zip(*knn_results))
        evidence = pa.StructArray.from_arrays(
            [
                self.ids.take(neighbour_indices),
                self.labels[neighbour_indices],
                similarities,
            ],
            ["id", "label", "cosine"],
        )
        fields = [
            _sigmoid(_calibration_features(votes, is_multi_match) @ self.curve),
            ragged.to_lists(self.space.terms.take(term_ids), bounds),
            ragged.to_lists(evidence, ragged.lengths_to_bounds(neighbour_counts)),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "terms", "evidence"])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels``.

    The training set is a random sample of at most ``max_examples`` labelled ids, downsampled
    further if the vectors would exceed roughly ``max_postings`` entries. Together with
    ``max_terms``, this bounds the size of the model sent to tasks. Null ids and other label values
    are ignored. Ids are deduplicated, keeping the highest label and the first text in sort order.
    With no examples, every text gets the same score, below 0.5.
    """
    texts_df, id_type = select_id_and_text(docs, id_col, text_col)
    sample_df = (
        labels.select(
            column(id_col).alias("id"), column(label_col).try_cast("int").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples_df = materialize(
        first_per_group(texts_df.join(broadcast(sample_df), "id"), ["id"], ["text"])
    )
    term_space = _select_terms(examples_df, max_terms)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in ragged.split_batches(batches):
            term_ids, weights, bounds, is_multi_match = term_space.vectors(
                block["text"]
            )
            output = block.select(["id", "label", "draw"]).append_column(
                "several", pa.array(is_multi_match)
            )
            output = output.append_column("terms", ragged.to_lists(term_ids, bounds))
            yield output.append_column("weights", ragged.to_lists(weights, bounds))

    schema = (
        f"id {id_type}, label INT, draw BIGINT, several BOOLEAN,"
        " terms ARRAY<BIGINT>, weights ARRAY<DOUBLE>"
    )
    vectors_df, num_postings = materialize_and_measure(
        examples_df.mapInArrow(vectorize_batches, schema), "sum(size(terms))"
    )
    vectors_df = vectors_df.where(
        pmod("draw", lit((num_postings or 0) // max_postings + 1)) == 0
    )
    # Cluster examples by their highest-weight term to keep the other blocks' upper bounds low.
    index_table = (
        vectors_df.where("size(terms) > 0")
        .withColumn("heaviest", expr("array_max(arrays_zip(weights, terms)).terms"))
        .toArrow()
        .sort_by([("heaviest", "ascending"), ("draw", "ascending")])
    )
    term_ids, bounds = ragged.from_lists(index_table["terms"])
    index = BlockMaxIndex(
        term_ids,
        ragged.from_lists(index_table["weights"])[0],
        bounds,
        len(term_space.idf),
    )
    ids = index_table["id"].combine_chunks()
    example_labels = index_table["label"].to_numpy()
    model = ToxicityModel(term_space, index, ids, id_type, example_labels, neighbours)
    return _calibrate_model(model, vectors_df)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, each word's index into it, and the per-text bounds."""
    words, bounds = ragged.split_words(texts, ragged.LETTERS_ONLY)
    words = words.dictionary_encode()
    vocabulary = pc.utf8_trim(pc.utf8_lower(words.dictionary), _PUNCTUATION)
    return vocabulary, words.indices.to_numpy(), bounds


def _extract_terms(vocabulary: pa.Array) -> pa.Array:
    """Return all words followed by their stems, grouped by increasing stem length.

    Stems end in an asterisk and are null where the word is shorter than the stem length.
    """
    lengths = pc.utf8_length(vocabulary)
    terms = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        terms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return pa.concat_arrays(terms)


def _to_term_id_matrix(term_ids: pa.Array) -> np.ndarray:
    """Reshape ids in ``_extract_terms`` order to one column per word, with -1 for missing terms."""
    return term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)


def _term_frequencies(
    term_id_matrix: np.ndarray, word_ids: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, term id and count of each (text, term) pair, sorted by row and term."""
    term_ids = term_id_matrix.take(word_ids, axis=1)
    pairs, counts = np.unique(
        (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _is_recurring(term_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return (term_counts > 1) & (term_counts * WORDS_PER_RECURRENCE >= word_counts)


def _minhash_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a short MinHash signature over each example's shingles."""
    multipliers = np.random.default_rng(0).integers(
        1 << 63, size=_NUM_MINHASHES, dtype=np.uint64
    )
    for block in ragged.split_batches(batches):
        vocabulary, word_ids, bounds = _tokenize_words(block["text"])
        word_hashes = pd.util.hash_array(np.asarray(vocabulary), categorize=False)[
            word_ids
        ]
        shingle_counts = np.maximum(np.diff(bounds) - _SHINGLE_WORDS + 1, 0)
        starts = ragged.concat_ranges(bounds[:-1], shingle_counts)
        shingles = sum(
            word_hashes[starts + i] * np.uint64(2 * i + 1)
            for i in range(_SHINGLE_WORDS)
        )
        minhashes = [
            ragged.reduce_sequences(
                shingles * (factor | 1),
                ragged.lengths_to_bounds(shingle_counts),
                np.minimum,
            )
            for factor in multipliers
        ]
        id_hashes = block["draw"].to_numpy()
        values = np.where(
            shingle_counts > 0, np.stack(minhashes).view(np.int64), id_hashes
        ).T.ravel()
        signatures = ragged.to_lists(
            values, _NUM_MINHASHES * np.arange(len(id_hashes) + 1)
        )
        yield pa.record_batch({"draw": id_hashes, "sketch": signatures})


def _example_weights(examples_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted id hashes and sample weights that sum to about 1 per near-duplicate cluster.

    Otherwise every rare word in a heavily duplicated toxic text would appear to predict toxicity.
    """
    signatures_df = examples_df.mapInArrow(
        _minhash_signatures, "draw BIGINT, sketch ARRAY<BIGINT>"
    )
    table = signatures_df.toArrow().sort_by("draw")
    cluster_sizes = []
    for minhashes in (
        ragged.from_lists(table["sketch"])[0].reshape(-1, _NUM_MINHASHES).T
    ):
        _, cluster_ids, counts = np.unique(
            minhashes, return_inverse=True, return_counts=True
        )
        cluster_sizes.append(counts[cluster_ids])
    return (
        table["draw"].to_numpy(),
        1 / np.sort(cluster_sizes, axis=0)[_NUM_MINHASHES // 2],
    )


def _term_counts(
    examples_df: DataFrame, id_hashes: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Compute weighted document frequencies over all examples (``n``) and ``toxic`` ones.

    Each term is counted separately for any occurrence and for recurrence (``must_recur``).
    """

    def compute_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in ragged.split_batches(batches):
            vocabulary, word_ids, bounds = _tokenize_words(block["text"])
            terms = _extract_terms(vocabulary).dictionary_encode()
            distinct_terms, term_id_matrix = terms.dictionary, _to_term_id_matrix(
                terms.indices
            )
            row_indices, term_ids, counts = _term_frequencies(
                term_id_matrix, word_ids, ragged.sequence_indices(bounds)
            )
            is_recurring = _is_recurring(counts, np.diff(bounds)[row_indices])
            block_weights = weights[
                np.searchsorted(id_hashes, block["draw"].to_numpy())
            ]
            for must_recur, mask in ((False, slice(None)), (True, is_recurring)):
                doc_freq, toxic_freq = (
                    np.bincount(
                        term_ids[mask],
                        row_weights[row_indices[mask]],
                        len(distinct_terms),
                    ).astype(float)
                    for row_weights in (
                        block_weights,
                        block_weights * block["label"].to_numpy(),
                    )
                )
                fields = [
                    distinct_terms,
                    np.full(len(distinct_terms), must_recur),
                    doc_freq,
                    toxic_freq,
                ]
                yield pa.record_batch(
                    fields, ["term", "must_recur", "n", "toxic"]
                ).filter(doc_freq > 0)

    schema = "term STRING, must_recur BOOLEAN, n DOUBLE, toxic DOUBLE"
    return (
        examples_df.mapInArrow(compute_doc_frequencies, schema)
        .groupBy("term", "must_recur")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    )


def _select_terms(examples_df: DataFrame, max_terms: int) -> TermSpace:
    """Select terms with a strong, significant association with the label, in either direction.

    A stem shared with harmless words occurs once in many long texts, so it is informative only when
    it recurs. Far fewer terms recur than occur, so recurring terms need no significance margin.
    """
    id_hashes, weights = _example_weights(examples_df)
    counts_df, base_rate = materialize_and_measure(
        _term_counts(examples_df, id_hashes, weights),
        "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(n), 0) + 2)",
    )
    doc_freq = col("n")
    toxic_freq = col("toxic")
    clean_freq = expr("n - toxic")
    log_likelihood_ratio = sum(
        when(observed > 0, observed * log(observed / (doc_freq * prior))).otherwise(0)
        for observed, prior in ((toxic_freq, base_rate), (clean_freq, 1 - base_rate))
    )
    log_odds_ratio = log(
        (toxic_freq + base_rate) / (clean_freq + 1 - base_rate)
    ) - math.log(base_rate / (1 - base_rate))
    margin = when(col("must_recur"), 0).otherwise(SIGNIFICANCE_MARGIN)
    min_ratio = when(col("must_recur"), MIN_RECURRING_ODDS_RATIO).otherwise(
        MIN_ODDS_RATIO
    )
    significant_df = (
        counts_df.where(log_likelihood_ratio >= math.log(1 + weights.sum()) + margin)
        .where(F.length("term") <= MAX_TERM_LENGTH)
        .where(F.abs(log_odds_ratio) >= log(min_ratio))
        .where((log_odds_ratio > 0) | ~col("must_recur"))
    )
    selected = (
        first_per_group(significant_df, ["term"], ["must_recur"])
        .orderBy(F.round(log_likelihood_ratio, 6).desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    idf = 1 + np.log((1 + weights.sum()) / (1 + selected["n"].to_numpy().round(6)))
    return TermSpace(
        selected["term"].combine_chunks(), idf, selected["must_recur"].to_numpy()
    )


def _calibrate_model(model: ToxicityModel, vectors_df: DataFrame) -> ToxicityModel:
    """Calibrate the model with Platt scaling on leave-one-out votes."""

    def compute_leave_one_out_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, bounds = ragged.from_lists(batch["terms"])
            weights, _ = ragged.from_lists(batch["weights"])
            self_indices = pc.index_in(batch["id"], model.ids).fill_null(-1).to_numpy()
            votes = np.zeros(batch.num_rows)
            for row in np.flatnonzero(self_indices >= 0):
                span = slice(bounds[row], bounds[row + 1])
                neighbour_indices, similarities = model.index.nearest(
                    term_ids[span], weights[span], model.neighbours + 1
                )
                non_self = np.flatnonzero(neighbour_indices != self_indices[row])[
                    : model.neighbours
                ]
                votes[row] = model.vote(
                    neighbour_indices[non_self], similarities[non_self]
                )
            yield batch.select(["label", "several"]).append_column(
                "vote", pa.array(votes)
            )

    vote_table = vectors_df.mapInArrow(
        compute_leave_one_out_votes, "label INT, several BOOLEAN, vote DOUBLE"
    ).toArrow()
    vote_table = vote_table.sort_by(
        [(name, "ascending") for name in vote_table.column_names]
    )
    # Nine pseudo-observations, a third with flipped labels, keep the fit finite and increasing.
    votes = np.append(vote_table["vote"], [0] * 3 + [1] * 6)
    is_multi_match = np.append(vote_table["several"], [False] * 6 + [True] * 3)
    labels = np.append(vote_table["label"], [0, 0, 1] + [0, 1, 1] * 2)
    features = _calibration_features(votes, is_multi_match)
    coefficients = np.zeros(3)
    for _ in range(25):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        coefficients += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    return replace(model, curve=coefficients)


def _calibration_features(votes: np.ndarray, is_multi_match: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(votes)), votes, votes * is_multi_match])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
