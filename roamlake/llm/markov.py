"""The forward-backward algorithm for hidden Markov models, vectorised across sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from roamlake.llm import ragged

# Training stores forward probabilities for every timestep, so sequences are split at this length.
SEGMENT_LENGTH = 128
_TRANSITION_PRIOR = 0.1
_EMISSION_PRIOR = 0.2


@dataclass(frozen=True)
class HiddenMarkovModel:
    """The initial, transition and emission probabilities of an HMM.

    These are indexed as ``start[state]``, ``moves[state, next]`` and ``emissions[state, symbol]``.
    """

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def at_random(
        cls, num_states: int, symbol_probs: np.ndarray, seed: int
    ) -> HiddenMarkovModel:
        """Initialise with a self-transition bias and randomly perturbed emissions per state."""
        noise = np.random.default_rng(seed).gamma(
            2.0, size=(num_states, len(symbol_probs))
        )
        start = np.full(num_states, 1 / num_states)
        return cls(
            start,
            0.7 * np.eye(num_states) + 0.3 * start,
            _normalise_rows(symbol_probs * noise),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_probs: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step, smoothing emissions towards the overall ``symbol_probs``."""
        start, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        return cls(
            _normalise_rows(start[0] + _TRANSITION_PRIOR),
            _normalise_rows(transitions + _TRANSITION_PRIOR),
            _normalise_rows(
                emissions.T + _EMISSION_PRIOR * len(symbol_probs) * symbol_probs
            ),
        )

    def no_counts(self) -> np.ndarray:
        """Return zeroed counts: a column per state, with start, transition and emission rows."""
        num_states, num_symbols = self.emissions.shape
        return np.zeros((1 + num_states + num_symbols, num_states))

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step. The expected counts are additive across sequences."""
        counts = self.no_counts()
        if not len(symbols):
            return counts
        num_states = len(self.start)
        transitions = self.moves.astype(np.float32)
        emissions = self.emissions.astype(np.float32)
        steps = list(
            ragged.iter_timesteps(
                symbols, ragged.split_into_windows(bounds, SEGMENT_LENGTH)[0]
            )[1]
        )
        forward, scaled_likelihoods = [], []
        prior = self.start.astype(np.float32)[:, None]
        for step in steps:
            likelihood = emissions.take(step, axis=1)
            joint = prior[:, : len(step)] * likelihood
            scale = 1 / joint.sum(axis=0)
            joint *= scale
            likelihood *= scale
            forward.append(joint)
            scaled_likelihoods.append(likelihood)
            prior = transitions.T @ joint
        weighted_backward = np.zeros((num_states, 0), np.float32)
        for posterior, likelihood in zip(
            reversed(forward), reversed(scaled_likelihoods)
        ):
            num_active = weighted_backward.shape[1]
            counts[1 : 1 + num_states] += transitions * (
                posterior[:, :num_active] @ weighted_backward.T
            )
            backward = transitions @ weighted_backward
            posterior[:, :num_active] *= backward
            likelihood[:, :num_active] *= backward
            weighted_backward = likelihood
        counts[0] = forward[0].sum(axis=1)
        observations = np.concatenate(steps).astype(np.intp)
        for state, posterior in enumerate(np.concatenate(forward, axis=1)):
            counts[1 + num_states :, state] = np.bincount(
                observations, posterior, emissions.shape[1]
            )
        return counts

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each full sequence's exact log10 likelihood with the scaled forward algorithm."""
        order, steps = ragged.iter_timesteps(symbols, bounds)
        emissions_by_symbol = np.ascontiguousarray(self.emissions.T)
        ones = np.ones(len(self.start))
        log_likelihoods = np.zeros(len(order))
        prior = self.start[None, :]
        for step in steps:
            joint = prior[: len(step)] * emissions_by_symbol.take(step, axis=0)
            scale = joint @ ones
            log_likelihoods[: len(step)] += np.log10(scale)
            prior = joint @ self.moves / scale[:, None]
        return log_likelihoods[np.argsort(order)]


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(weights / weights.sum(axis=-1, keepdims=True))
