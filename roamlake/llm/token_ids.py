"""Encode text with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from roamlake.llm import ragged
from roamlake.llm.word_memory import WordTokenCache

_WORDS_PER_CALL = 512

# Lookup table of the possible final bytes of a UTF-8 whitespace or control character.
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[[*range(0x21), *range(0x80, 0x8F), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


class TokenEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    A plain byte-level tokenizer always splits at a space that follows a visible character, so texts
    are split there and only uncached words are encoded. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.by_word = _splits_at_spaces(tokenizer, vocabulary)
        self.token_bytes = np.zeros(self.size, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = WordTokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text bounds. Null texts are treated as empty."""
        if not self.by_word:
            text_list = texts.fill_null("").to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                text_list, add_special_tokens=False
            )
            list_type = pa.list_(pa.from_numpy_dtype(self.dtype))
            return ragged.from_lists(
                pa.array([enc.ids for enc in encodings], list_type)
            )
        data, bounds = ragged.from_binary(texts)
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        after_two_byte_letter = data[spaces - 2] > 0xC2
        word_starts = spaces[after_two_byte_letter | ~_MAY_END_SPACE[data[spaces - 1]]]
        return self.words.encode(data, bounds, word_starts)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, recovering their bounds from token lengths (one byte per character)."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[i : i + _WORDS_PER_CALL]
            for i in range(0, len(word_list), _WORDS_PER_CALL)
        )
        encodings = (
            self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(enc.ids for (enc,) in encodings), self.dtype
        )
        token_bounds = ragged.lengths_to_bounds(self.token_bytes[ids])
        return ragged.to_lists(
            ids, np.searchsorted(token_bounds, ragged.from_binary(words)[1])
        )


def _splits_at_spaces(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or " " in token.content
            or not token.content.isascii()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
