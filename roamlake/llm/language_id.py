"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled reference text. An input text is greedily
parsed into the longest phrases that occur in that reference. The phrase count times the encoding
cost per phrase estimates the cross entropy, and the language with the lowest estimate is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64

from roamlake.llm import ragged
from roamlake.llm.frames import column
from roamlake.operators.ranking import top_per_group
from roamlake.sources.scratch import materialize_and_measure

UNDETERMINED = "und"
PASSAGE_CHARS = 256
# Parsing is vectorised across a block's windows. Each window starts a new phrase in every language.
WINDOW_BYTES = 1024
MAX_LANGUAGES = 1000

_SAMPLE_SLOTS = 64
_AUTOMATON_SCHEMA = (
    "lang STRING, reference_bytes LONG, symbols BINARY, rows LONG, edges BINARY"
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton as a transition table with one row per state and one column per symbol.

    ``symbols`` maps bytes to symbol IDs, with 0 for bytes absent from the reference. Each table
    entry is the offset of the next state's row. A mismatch transitions to a restart state: one of
    the first rows, representing a new phrase that starts with that symbol. The number of visits to
    restart states is the phrase count.

    Most entries are restarts, so the table is serialised sparsely: ``edges`` holds the indices and
    values of the other entries. Tasks rebuild the dense table for one language at a time.
    """

    lang: str
    reference_bytes: int
    symbols: bytes
    rows: int
    edges: bytes

    @classmethod
    def of(cls, lang: str, reference: bytes) -> SuffixAutomaton:
        """Build an automaton that collapses repeated spaces. ``reference`` must not repeat them."""
        alphabet = sorted(set(reference))
        symbols = bytes(
            alphabet.index(b) + 1 if b in alphabet else 0 for b in range(256)
        )
        width = len(alphabet) + 1
        states = _build_suffix_automaton(reference.translate(symbols))
        table = np.tile(np.arange(width, dtype=np.int32), (width + len(states), 1))
        for state, edges in enumerate(states):
            for symbol, target in edges.items():
                table[width + state, symbol] = width + target
                if symbol == symbols[ord(" ")]:
                    table[width + target, symbol] = width + target
        table[1:width] = table[table[width, 1:]]
        indices = np.flatnonzero(table != np.arange(width))
        sparse_edges = np.stack([indices, table.take(indices) * width]).astype(np.int32)
        return cls(lang, len(reference), symbols, len(table), sparse_edges.tobytes())

    @property
    def phrase_bits(self) -> float:
        """The number of bits needed to encode a phrase's reference offset and length."""
        return math.log2(self.reference_bytes + 1) + 8

    def count_phrases(self, steps: list[bytes], num_sequences: int) -> np.ndarray:
        """Count the phrases in each sequence, given the sequences' bytes grouped by timestep."""
        width = max(self.symbols) + 1
        transitions = np.tile(width * np.arange(width, dtype=np.int32), self.rows)
        transitions.put(*np.frombuffer(self.edges, np.int32).reshape(2, -1))
        restart_rows_end = width**2
        states = np.zeros(num_sequences, np.int32)
        counts = np.zeros(num_sequences, np.int16)
        for step in steps:
            symbols = np.frombuffer(step.translate(self.symbols), np.uint8)
            states = transitions.take(states[: len(step)] + symbols)
            counts[: len(step)] += states < restart_rows_end
        return counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one automaton per trained language, sorted by label."""

    automata: tuple[SuffixAutomaton, ...]

    def identify(self, text: Column) -> Column:
        """Classify the full text, returning a struct of ``lang``, ``score`` and ``bits_per_byte``.

        The score is the predicted language's softmax weight over negative normalised phrase
        counts. Ties resolve to the first label. Returns ``und`` and zeros if the text is null or
        contains no letters, or if the model has no languages.
        """

        @arrow_udf("lang STRING, score DOUBLE, bits_per_byte DOUBLE")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for block in ragged.block_slices(batch):
                    yield self._verdicts(batch[block])

        return identify_language(coalesce(text.cast("string"), lit("")))

    def phrase_counts(self, texts: pa.Array) -> np.ndarray:
        """Return phrase counts with one row per text and one column per language."""
        data, bounds = ragged.from_binary(pc.utf8_lower(texts))
        window_bounds, text_windows = ragged.split_into_windows(bounds, WINDOW_BYTES)
        order, raw_steps = ragged.iter_timesteps(data, window_bounds)
        steps = [
            values.tobytes().translate(ragged.LETTERS_ONLY) for values in raw_steps
        ]
        counts = np.zeros((len(order), len(self.automata)), np.int64)
        for lang_index, automaton in enumerate(self.automata):
            counts[order, lang_index] = automaton.count_phrases(steps, len(order))
        return ragged.reduce_sequences(counts, text_windows)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
        if self.automata and has_letter.any():
            phrase_bits = np.array(
                [automaton.phrase_bits for automaton in self.automata]
            )
            bits = self.phrase_counts(texts)[has_letter] * phrase_bits
            min_bits = bits.min(axis=1)
            weights = np.exp((min_bits[:, None] - bits) / phrase_bits.max())
            langs[has_letter] = [
                self.automata[best].lang for best in bits.argmin(axis=1)
            ]
            scores[has_letter] = 1 / weights.sum(axis=1)
            bits_per_byte[has_letter] = (
                min_bits / pc.binary_length(texts).to_numpy()[has_letter]
            )
        fields = [pa.array(langs, pa.string()), scores, bits_per_byte]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "bits_per_byte"])


def train_language_identifier(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 800,
    bytes_per_language: int = 1 << 16,
    total_bytes: int = 1 << 19,
) -> LanguageIdentifier:
    """Train an identifier on rows that have a language label and contain at least one letter.

    Each language's reference text concatenates one random passage from each of up to
    ``docs_per_language`` sampled documents, with duplicate passages removed. It is capped at both
    ``bytes_per_language`` and an equal share of ``total_bytes``, which bounds the size of the model
    sent to tasks.
    """
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        column(text_col).cast("string").alias("text"),
        xxhash64(column(id_col), column(text_col)).alias("draw"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    start_expr = (
        f"1 + pmod(xxhash64(text), greatest(1, length(text) - {PASSAGE_CHARS}))"
    )
    passages = labelled.selectExpr(
        "lang",
        "draw",
        f"substring(text, int({start_expr}), {PASSAGE_CHARS}) AS passage",
    )
    sample, num_languages = materialize_and_measure(
        _sample_per_language(passages, docs_per_language), "count_if(place = 1)"
    )
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has {num_languages} values, too many to be languages"
        )
    max_reference_bytes = min(bytes_per_language, total_bytes // max(num_languages, 1))

    def build_automaton(group: pa.Table) -> pa.Table:
        unique_passages = pc.utf8_lower(
            pc.unique(group.sort_by("place")["passage"])
        ).to_pylist()
        words = (
            " ".join(unique_passages).encode().translate(ragged.LETTERS_ONLY).split()
        )
        reference = b" ".join([b"", *words, b""])[:max_reference_bytes]
        return pa.Table.from_pylist(
            [vars(SuffixAutomaton.of(group["lang"][0].as_py(), reference))]
        )

    rows = (
        sample.groupBy("lang")
        .applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
        .collect()
    )
    return LanguageIdentifier(tuple(SuffixAutomaton(*row) for row in sorted(rows)))


def _sample_per_language(passages: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows per language, with each row's rank in ``place``.

    The language key is first salted, and each bucket is capped well above its share of the sample.
    This bounds the rows shuffled to a single task, regardless of the number of input partitions.
    """
    salted = passages.withColumn("slot", pmod("draw", lit(_SAMPLE_SLOTS)))
    capped = top_per_group(
        salted, ["lang", "slot"], ["draw"], 2 * max_rows // _SAMPLE_SLOTS + 8
    )
    return top_per_group(capped.drop("slot", "place"), ["lang"], ["draw"], max_rows)


def _build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Build each state's outgoing edges with the online algorithm. State 0 is the initial state."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]
    return edges
