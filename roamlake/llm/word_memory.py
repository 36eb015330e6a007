"""Word-level token cache that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from roamlake.llm import ragged

REMEMBERED_WORDS = 750_000


class WordTokenCache:
    """Caches ids for the first ``REMEMBERED_WORDS`` distinct words, covering the frequent ones."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = encode_words(self._words)

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split UTF-8 texts at ``word_starts`` and return their token ids and per-text bounds."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_starts] = is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        words = ragged.to_binary(data, split_offsets).view(pa.string())
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_words(dict_array.dictionary[num_cached:])]
        )
        self._words, self._ids = (
            dict_array.dictionary[:REMEMBERED_WORDS],
            ids_by_word[:REMEMBERED_WORDS],
        )
        values, word_bounds = ragged.from_lists(ids_by_word)
        # take() is several times faster on binary arrays than on list arrays.
        packed_ids = ragged.to_binary(values, word_bounds).take(
            dict_array.indices[num_cached:]
        )
        ids, byte_bounds = ragged.from_binary(packed_ids)
        return (
            ids.view(values.dtype),
            byte_bounds[np.searchsorted(split_offsets, bounds)] // values.itemsize,
        )
