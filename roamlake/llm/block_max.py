"""Exact top-k dot product search over sparse vectors, using a block-max inverted index."""

from __future__ import annotations

import numpy as np

from roamlake.llm import ragged

INITIAL_BLOCKS = 4
# Upper bounds and scores are summed separately, so rounding may put a bound just below a score.
_SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Posting lists over vectors with positive weights, split into blocks of consecutive vectors.

    A run is the part of a term's posting list within one block, and stores its maximum weight.
    These maxima give an upper bound on the score of every vector in a block. A search first scores
    the blocks with the highest bounds, then only those whose bound reaches the k-th best score
    from that first pass.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        term_count: int,
        block_size: int = 32,
    ):
        term_order = np.argsort(terms, kind="stable")
        self.vectors = ragged.sequence_indices(bounds)[term_order]
        self.weights = weights[term_order]
        block_count = len(bounds) // block_size + 1
        run_keys, run_starts = np.unique(
            terms[term_order] * block_count + self.vectors // block_size,
            return_index=True,
        )
        self.run_bounds = np.append(run_starts, len(terms))
        self.run_blocks = run_keys % block_count
        self.run_maxima = ragged.reduce_sequences(
            self.weights, self.run_bounds, np.maximum
        )
        self.term_runs = np.searchsorted(
            run_keys // block_count, np.arange(term_count + 1)
        )
        self.postings_read = 0

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and scores of the top ``k`` vectors that share a term with the query.

        Ties are broken by the lowest index.
        """
        run_counts = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = ragged.concat_ranges(self.term_runs[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self.run_maxima[runs])
        is_initial_block = np.zeros(len(upper_bounds), bool)
        is_initial_block[np.argsort(-upper_bounds)[:INITIAL_BLOCKS]] = True
        run_mask = is_initial_block[blocks]
        indices, scores = self._read(runs[run_mask], query_weights[run_mask])
        threshold = (
            np.partition(scores, -k)[-k] - _SCORE_TOLERANCE if len(scores) >= k else 0
        )
        run_mask = (~is_initial_block & (upper_bounds > threshold))[blocks]
        extra_indices, extra_scores = self._read(
            runs[run_mask], query_weights[run_mask], threshold
        )
        indices = np.append(indices, extra_indices)
        scores = np.append(scores, extra_scores)
        top_k = np.lexsort((indices, -scores))[:k]
        return indices[top_k], scores[top_k]

    def _read(
        self, runs: np.ndarray, query_weights: np.ndarray, threshold: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.run_bounds[runs + 1] - self.run_bounds[runs]
        postings = ragged.concat_ranges(self.run_bounds[runs], lengths)
        self.postings_read += len(postings)
        products = np.repeat(query_weights, lengths) * self.weights[postings]
        scores = np.bincount(self.vectors[postings], products)
        indices = np.flatnonzero(scores > max(threshold, 0))
        return indices, scores[indices]
