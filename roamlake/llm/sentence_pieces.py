"""SentencePiece encoding and decoding, with Viterbi scores shared across common word prefixes.

Each task deduplicates and sorts the normalised words in a block of texts. Sorted order equals a
depth-first traversal of their trie, so forward scores are kept on a stack and each word only
computes the scores past its common prefix with the previous word. No shuffle is required.

Unigram models select the path with the highest total score. BPE models allow two adjacent pieces
only if running BPE on their concatenation reproduces those two pieces. Exactly one path satisfies
this constraint, the BPE segmentation of the whole word, so the ids match the SentencePiece library.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from sentencepiece import SentencePieceProcessor

from roamlake.llm import ragged
from roamlake.llm.frames import cache_per_worker
from roamlake.llm.word_memory import WordTokenCache

WORD_BOUNDARY_MARKER = "▁"
# Larger blocks reuse more words and prefixes but need more memory.
BLOCK_BYTES = 6 << 20
MAX_CACHED_TRANSITIONS = 1 << 20
UNKNOWN_PENALTY = 10.0


def encode(text: Column, model_path: str) -> Column:
    """Encode text as a struct of token ``ids`` and ``lossless``, true if the text round-trips.

    Null is treated as an empty string and produces no ids. Out-of-vocabulary characters fall back
    to byte pieces, or to the unknown id if the model has none. As in SentencePiece, a literal
    U+2581 decodes to a space, so text containing it is not lossless. The model file only needs to
    exist on the driver.
    """
    load_model = _make_model_loader(model_path)

    @arrow_udf("ids ARRAY<INT>, lossless BOOLEAN")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in ragged.block_slices(batch, BLOCK_BYTES):
                ids = load_model().encode(batch[block])
                lossless = pc.equal(load_model().decode(ids), batch[block])
                yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    return encode_pieces(coalesce(text.cast("string"), lit("")))


def decode(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string. Control, null and out-of-vocabulary ids are skipped,
    and byte pieces that are not valid UTF-8 are replaced with U+FFFD.
    """
    load_model = _make_model_loader(model_path)

    @arrow_udf("string")
    def decode_pieces(batch: pa.Array) -> pa.Array:
        return load_model().decode(batch)

    return decode_pieces(ids.cast("array<bigint>"))


def _make_model_loader(model_path: str) -> Callable[[], _SentencePieceModel]:
    model_proto = Path(model_path).read_bytes()
    return cache_per_worker(
        SparkSession.active(), lambda: _SentencePieceModel(model_proto)
    )


@dataclass(eq=False, slots=True)
class _Piece:
    """A piece. ``merges`` holds each BPE merge's score and the pre-merge first and last symbols."""

    length: int
    score: float
    ids_backwards: list[int]
    merges: list[tuple[float, str, str]]
    may_follow: dict[_Piece | None, bool] = field(default_factory=dict)


@dataclass(slots=True)
class _SuffixState:
    """Automaton state: the longest input suffix that starts a piece, and the pieces ending here."""

    text: str
    pieces: list[_Piece]
    extended: dict[str, _SuffixState] = field(default_factory=dict)


class _SentencePieceModel:
    """Encoder and decoder that uses the library only to load the model and normalise text."""

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        self.scores = {}
        self.byte_ids = {}
        piece_bytes = []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                self.scores[piece] = processor.get_score(piece_id)
                piece_bytes.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.scores
        ):
            raise ValueError(
                "Models with pieces that span several words are not supported"
            )
        self.spellings = pa.array([*piece_bytes, b""], pa.binary())
        self.adds_space = processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self.by_merges = _is_bpe(processor)
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.beginnings = {
            piece[:end] for piece in self.scores for end in range(1, len(piece) + 1)
        }
        self.pieces, self.endings, self.steps = {}, {}, 0
        self.words = WordTokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Normalise and encode texts, starting a new word at each run of boundary markers."""
        normalized = pa.array(
            [self.library.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        data, bounds = ragged.from_binary(normalized)
        first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(data == first_byte)
        markers = markers[
            (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
        ]
        word_starts = markers[np.diff(markers, prepend=-4) != 3]
        return ragged.to_lists(*self.words.encode(data, bounds, word_starts))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids, bounds = ragged.from_lists(ids)
        empty_id = len(self.spellings) - 1
        safe_ids = np.where(
            (flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id
        ).astype(np.int32)
        utf8_texts = pc.binary_join(
            ragged.to_lists(self.spellings.take(safe_ids), bounds), b""
        )
        prefix = " " if self.adds_space else ""
        texts = [
            text.decode(errors="replace").removeprefix(prefix)
            for text in utf8_texts.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self.steps > MAX_CACHED_TRANSITIONS:
            self.pieces, self.endings, self.steps = {}, {}, 0
        order = pc.sort_indices(words).to_numpy()
        ids, ends = self._walk(words.take(order).to_numpy(zero_copy_only=False))
        ids, bounds = np.array(ids[::-1], np.int32), len(ids) - np.array(ends[::-1])
        # Collapse consecutive unknown characters within a word into a single unknown piece.
        keep_mask = np.ones(len(ids), bool)
        keep_mask[1:] = (ids[1:] != ids[:-1]) | (ids[1:] != self.library.unk_id())
        keep_mask[bounds[:-1]] = True
        id_lists = ragged.to_lists(
            ids[keep_mask], ragged.lengths_to_bounds(keep_mask)[bounds]
        )
        return id_lists.take(np.argsort(order[::-1]))

    def _walk(self, sorted_words: np.ndarray) -> tuple[list[int], list[int]]:
        """Run Viterbi depth-first over the trie and return each word's reversed ids and bounds.

        The stacks hold the best path's score, its last piece and the suffix state at each depth.
        """
        stack_size = max(map(len, sorted_words), default=0) + 1
        forward_scores = [0.0] * stack_size
        last_pieces = [None] * stack_size
        states = [_SuffixState("", [])] * stack_size
        ids = []
        ends = [0]
        prev_word = ""
        is_bpe = self.by_merges
        for word in sorted_words:
            depth = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                depth += 1
            state = states[depth]
            for char in word[depth:]:
                depth += 1
                state = state.extended.get(char) or self._extend(state, char)
                states[depth], best_score = state, -math.inf
                for piece in state.pieces:
                    start = depth - piece.length
                    allowed = (
                        piece.may_follow.get(last_pieces[start]) if is_bpe else True
                    )
                    if allowed is None:
                        allowed = self._may_follow(last_pieces[start], piece)
                    if allowed and forward_scores[start] + piece.score > best_score:
                        forward_scores[depth] = best_score = (
                            forward_scores[start] + piece.score
                        )
                        last_pieces[depth] = piece
                        if is_bpe:
                            break
            while depth:
                ids += last_pieces[depth].ids_backwards
                depth -= last_pieces[depth].length
            ends.append(len(ids))
            prev_word = word
        return ids, ends

    def _extend(self, state: _SuffixState, char: str) -> _SuffixState:
        suffixes = [state.text[start:] + char for start in range(len(state.text))]
        text = next((suffix for suffix in suffixes if suffix in self.beginnings), char)
        if text not in self.endings:
            piece_texts = [
                *(suffix for suffix in suffixes if suffix in self.scores),
                char,
            ]
            self.endings[text] = _SuffixState(text, list(map(self._piece, piece_texts)))
        self.steps += 1
        return state.extended.setdefault(char, self.endings[text])

    def _piece(self, text: str) -> _Piece:
        if text not in self.pieces:
            ids = [
                (
                    self.library.piece_to_id(text)
                    if text in self.scores
                    else self.library.unk_id()
                )
            ]
            if self.byte_ids and text not in self.scores:
                ids = [self.byte_ids[byte] for byte in reversed(text.encode())]
            score = self.scores.get(text, self.unknown_score)
            self.pieces[text] = _Piece(len(text), score, ids, list(self._merges(text)))
        return self.pieces[text]

    def _merges(self, text: str) -> Iterator[tuple[float, str, str]]:
        """Yield greedy BPE merges, leftmost on ties, then a -inf entry once no merge remains."""
        symbols = list(text)
        while True:
            scores = [
                self.scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            yield best_score, symbols[0], symbols[-1]
            if best_score == -math.inf:
                return
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _may_follow(self, left: _Piece | None, right: _Piece) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        allowed = len(right.merges[-1][1]) == right.length
        i = j = 0
        while left and allowed:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left.merges[i],
                right.merges[j],
            )
            boundary_score = self.scores.get(left_symbol + right_symbol, -math.inf)
            allowed = boundary_score <= left_score or boundary_score < right_score
            if left_score == right_score == -math.inf:
                break
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        self.steps += 1
        return right.may_follow.setdefault(left, allowed)


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect BPE by probing unigram-only n-best encoding, as the model type is not exposed."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False
