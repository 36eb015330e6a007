"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Each text is tokenised into ASCII-lowercased words followed by an end token. A hidden state emits a
symbol: the end token, a high-frequency word, or a word class hashed from prefix and suffix. Within
a class, word probabilities use add-0.5 smoothing, with a pseudocount of 0.5 reserved for unknown
words. This factor is independent of the state, so it is computed outside the forward recursion.
Tasks therefore hold only a bounded head vocabulary, and tail word counts are looked up with a join.
The head also keeps frequent words out of that join, where they would cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from roamlake.llm import ragged
from roamlake.llm.frames import column, select_id_and_text
from roamlake.llm.markov import SEGMENT_LENGTH, HiddenMarkovModel
from roamlake.operators.joins import skew_join
from roamlake.sources.scratch import materialize

SMOOTHING = 0.5
WORD_CLASSES = 1021
WORD_SYMBOLS = 8192
MIN_SYMBOL_COUNT = 5
# Longer words are looked up through the tail join, which also bounds the head's size in bytes.
MAX_HEAD_WORD_BYTES = 128
WARM_UP_SEGMENTS = 512
WARM_UP_ITERATIONS = 30

# Lower symbol IDs are word classes and higher IDs are individual words. Words are never empty, so
# the empty string represents the end token in the word counts.
_END_SYMBOL = WORD_CLASSES
_TEXT_BLOCK_BYTES = 7 << 20
_TRAINING_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words with their counts and symbol IDs, plus corpus-wide totals.

    ``masses`` holds the total smoothed count of the tokens mapped to each symbol.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int

    def read(self, words: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return head indices (-1 if absent), then symbols and bounds that include end tokens."""
        head_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        symbols = np.append(self.symbols, np.uint16(0))[head_indices]
        symbols[head_indices < 0] = _hash_word_classes(words.filter(head_indices < 0))
        return (
            head_indices,
            np.insert(symbols, bounds[1:], _END_SYMBOL),
            bounds + np.arange(len(bounds)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``tail`` has the ``word`` and count ``n`` of all words outside the head."""

    chain: HiddenMarkovModel
    vocabulary: Vocabulary
    tail: DataFrame

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's ID, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the model's exact log10 probability of the full text, and ``base_score`` is the
        smoothed unigram baseline. Null text is treated as empty and has only the end token. IDs may
        be null or duplicated, and other columns are ignored.
        """
        hmm, vocabulary = self.chain, self.vocabulary
        texts, id_type = select_id_and_text(docs, id_col, text_col)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in ragged.split_batches(batches, block_bytes=_TEXT_BLOCK_BYTES):
                yield _score_with_head_vocabulary(block, hmm, vocabulary)

        schema = (
            f"id {id_type}, n_tokens BIGINT, head_known BIGINT, head_log DOUBLE,"
            " chain_log DOUBLE, other_words ARRAY<STRING>"
        )
        head_scores = materialize(
            texts.mapInArrow(score_batches, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        log_correction = log10(1 + col("n") / SMOOTHING)
        tail_scores = (
            skew_join(
                head_scores.select("row", explode("other_words").alias("word")),
                self.tail,
                "word",
            )
            .groupBy("row")
            .agg(
                count("*").alias("tail_known"), F.sum(log_correction).alias("tail_log")
            )
        )
        log_count_sum = expr("head_log + coalesce(tail_log, 0)")
        unigram_total = vocabulary.tokens + SMOOTHING * (vocabulary.distinct_tokens + 1)
        return head_scores.join(tail_scores, "row", "left").select(
            col("id").alias(id_col),
            "n_tokens",
            expr("head_known + coalesce(tail_known, 0) AS n_known"),
            (log_count_sum - col("n_tokens") * math.log10(unigram_total)).alias(
                "base_score"
            ),
            (log_count_sum + col("chain_log")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    num_states: int = 12,
    iterations: int = 3,
    head_words: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Count all words, then run ``iterations`` of Baum-Welch over all texts.

    Training is warm-started on a small sample. ``head_words`` limits the vocabulary size held by
    each task. Null texts are treated as empty, and rows are not deduplicated. Empty input produces
    a model with an empty vocabulary.
    """
    texts = docs.select(column(text_col).cast("string").alias("text"))
    word_counts = materialize(
        texts.mapInArrow(_count_words, "word STRING, n BIGINT")
        .repartition("word")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    vocabulary, tail = _split_vocabulary(word_counts, head_words)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in ragged.split_batches(batches, block_bytes=_TEXT_BLOCK_BYTES):
            _, symbols, bounds = vocabulary.read(*ragged.split_words(block["text"]))
            yield pa.record_batch({"symbols": ragged.to_binary(symbols, bounds)})

    sequences = materialize(texts.mapInArrow(encode_texts, "symbols BINARY"))
    symbol_probs = vocabulary.masses / vocabulary.masses.sum()
    hmm = _warm_up_hmm(
        HiddenMarkovModel.at_random(num_states, symbol_probs, seed),
        sequences,
        symbol_probs,
    )
    for _ in range(iterations):
        hmm = HiddenMarkovModel.from_counts(
            _expected_counts(hmm, sequences), symbol_probs
        )
    return LanguageModel(hmm, vocabulary, tail)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in ragged.split_batches(batches, block_bytes=2 * _TEXT_BLOCK_BYTES):
        word_counts = pc.value_counts(ragged.split_words(block["text"])[0])
        yield pa.record_batch(word_counts.flatten(), ["word", "n"])
        yield pa.record_batch({"word": [""], "n": [block.num_rows]})


def _hash_word_classes(words: pa.Array) -> np.ndarray:
    """Hash each word's first byte and last two, which best indicate language and part of speech."""
    data, bounds = ragged.from_binary(words)
    first, last = bounds[:-1], bounds[1:] - 1
    affix_bytes = data[np.stack([first, np.maximum(first, last - 1), last], axis=1)]
    return (
        affix_bytes
        @ np.array([1 << 16, 1 << 8, 1])
        * 2654435761
        % (1 << 32)
        % WORD_CLASSES
    )


def _split_vocabulary(
    word_counts: DataFrame, head_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Split head from tail at the lowest count exceeded by at most ``head_words`` short words."""
    words = word_counts.filter("word != ''")
    is_short = octet_length("word") <= MAX_HEAD_WORD_BYTES
    count_histogram = words.filter(is_short).groupBy("n").count()
    top_bins = count_histogram.orderBy(desc("n")).limit(head_words + 1).toArrow()
    exceeds_limit = np.cumsum(top_bins["count"].to_numpy()) > head_words
    count_threshold = int(top_bins["n"].to_numpy()[exceeds_limit].max(initial=0))
    in_head = is_short & (col("n") > count_threshold)
    tail = words.filter(~in_head)
    head = word_counts.filter(in_head | (col("word") == "")).toArrow()
    num_texts = sum(head.filter(pc.field("word") == "")["n"].to_pylist())
    head = head.filter(pc.field("word") != "").sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    head_vocab = head["word"].combine_chunks()
    head_counts = head["n"].to_numpy()

    @arrow_udf("bigint")
    def word_class(tail_words: pa.Array) -> pa.Array:
        return pa.array(_hash_word_classes(tail_words))

    class_totals = tail.groupBy(word_class("word").alias("class")).agg(
        F.sum("n"), count("*")
    )
    classes, tail_token_counts, tail_vocab_sizes = map(
        np.asarray, class_totals.toArrow().columns
    )
    num_word_symbols = min(WORD_SYMBOLS, int((head_counts >= MIN_SYMBOL_COUNT).sum()))
    symbols = _hash_word_classes(head_vocab).astype(np.uint16)
    symbols[:num_word_symbols] = _END_SYMBOL + 1 + np.arange(num_word_symbols)
    masses = np.concatenate(
        [
            np.full(WORD_CLASSES, SMOOTHING),
            [num_texts + SMOOTHING],
            np.zeros(num_word_symbols),
        ]
    )
    masses += np.bincount(symbols, head_counts + SMOOTHING, len(masses))
    masses[classes] += tail_token_counts + SMOOTHING * tail_vocab_sizes
    vocabulary = Vocabulary(
        head_vocab,
        head_counts,
        symbols,
        masses,
        num_texts,
        tokens=int(head_counts.sum() + tail_token_counts.sum()) + num_texts,
        distinct_tokens=len(head_counts)
        + int(tail_vocab_sizes.sum())
        + (num_texts > 0),
    )
    return vocabulary, tail


def _unpack_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ragged.from_binary(sequences)
    return data.view(np.uint16), bounds // 2


def _warm_up_hmm(
    hmm: HiddenMarkovModel, sequences: DataFrame, symbol_probs: np.ndarray
) -> HiddenMarkovModel:
    """Pretrain on sampled segments to differentiate the states, saving many full-corpus passes."""
    start_expr = (
        f"1 + 2 * pmod(draw, greatest(1, length(symbols) div 2 - {SEGMENT_LENGTH - 1}))"
    )
    sample = (
        sequences.withColumn("draw", xxhash64("symbols"))
        .selectExpr(
            "draw",
            f"substring(symbols, int({start_expr}), {2 * SEGMENT_LENGTH}) AS segment",
        )
        .orderBy("draw")
        .limit(WARM_UP_SEGMENTS)
        .toArrow()
    )
    segments = _unpack_sequences(pc.unique(sample["segment"]))
    for _ in range(WARM_UP_ITERATIONS):
        hmm = HiddenMarkovModel.from_counts(
            hmm.expected_counts(*segments), symbol_probs
        )
    return hmm


def _expected_counts(hmm: HiddenMarkovModel, sequences: DataFrame) -> np.ndarray:
    """Aggregate expected counts per partition, then across partitions, into a fixed-size matrix."""
    state_cols = [f"state_{state}" for state in range(len(hmm.start))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = hmm.no_counts()
        for block in ragged.split_batches(batches, "symbols", _TRAINING_BLOCK_BYTES):
            counts += hmm.expected_counts(*_unpack_sequences(block["symbols"]))
        row_indices = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [row_indices, *counts[row_indices].T.copy()], ["line", *state_cols]
        )

    schema = ", ".join(["line BIGINT", *(f"{name} DOUBLE" for name in state_cols)])
    row_indices, *sums = (
        sequences.mapInArrow(aggregate_partition, schema)
        .groupBy("line")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    totals = hmm.no_counts()
    totals[row_indices.to_numpy()] = np.column_stack(sums)
    return totals


def _score_with_head_vocabulary(
    block: pa.RecordBatch, hmm: HiddenMarkovModel, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Score texts, treating words outside the head as unknown, and return those words too.

    ``head_log`` is the sum of the log smoothed counts. ``chain_log`` is the remainder of the score:
    the log-likelihood of the symbols minus the sum of their log masses.
    """
    words, word_bounds = ragged.split_words(block["text"])
    head_indices, symbols, bounds = vocabulary.read(words, word_bounds)
    tail_bounds = ragged.lengths_to_bounds(head_indices < 0)[word_bounds]
    log_counts = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)
    log_end_count = math.log10(vocabulary.texts + SMOOTHING)
    log_masses = ragged.reduce_sequences(np.log10(vocabulary.masses)[symbols], bounds)
    return pa.record_batch(
        {
            "id": block["id"],
            "n_tokens": np.diff(bounds),
            "head_known": np.diff(word_bounds - tail_bounds) + (vocabulary.texts > 0),
            "head_log": ragged.reduce_sequences(log_counts[head_indices], word_bounds)
            + log_end_count,
            "chain_log": hmm.log10_likelihoods(symbols, bounds) - log_masses,
            "other_words": ragged.to_lists(words.filter(head_indices < 0), tail_bounds),
        }
    )
