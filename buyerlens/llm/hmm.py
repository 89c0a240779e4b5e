"""A discrete hidden Markov model with batched, scaled forward and backward recursions.

Sequences are packed longest first and processed together, so each time step takes a few matrix
operations over the active sequences (Rabiner, "A tutorial on hidden Markov models", 1989).
"""

from typing import NamedTuple

import numpy as np

from buyerlens.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Symbols per chunk when combining the forward and backward passes. Avoids a third full-size array.
_STRETCH = 1 << 13


class HiddenMarkovModel(NamedTuple):
    """Initial state, transition and emission probabilities, or their expected counts."""

    first: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray


class _PackedSequences:
    """Sequences packed in time-major order, so the symbols of each time step are contiguous."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        self.sequences = longest_first[concat_ranges(0, batch_sizes)]
        self.symbols = symbols[
            offsets[self.sequences] + parent_indices(batch_sizes)
        ].astype(np.intp)
        self.steps = list(
            zip(lengths_to_offsets(batch_sizes).tolist(), batch_sizes.tolist())
        )
        self._running = batch_sizes

    def predecessors(self) -> np.ndarray:
        """Return the packed index of each symbol's predecessor, skipping the first time step."""
        return concat_ranges(lengths_to_offsets(self._running)[:-2], self._running[1:])


def _emission_probabilities(
    model: HiddenMarkovModel, packed: _PackedSequences
) -> np.ndarray:
    """Return per-state emission probabilities, one row per symbol so time steps are contiguous."""
    return np.ascontiguousarray(model.emissions.T).take(packed.symbols, axis=0)


def _forward(
    model: HiddenMarkovModel, packed: _PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(state | symbols so far) and the scaling factors P(symbol | preceding symbols)."""
    alpha = _emission_probabilities(model, packed)
    scale = np.empty(len(alpha), alpha.dtype)
    prior = model.first[None]
    ones = np.ones_like(model.moves)
    for start, batch_size in packed.steps:
        alpha_t = alpha[start : start + batch_size]
        alpha_t *= prior[:batch_size]
        row_sums = alpha_t.dot(ones)
        alpha_t /= row_sums
        scale[start : start + batch_size] = row_sums[:, 0]
        prior = alpha_t.dot(model.moves)
    return alpha, scale


def log10_likelihoods(
    model: HiddenMarkovModel, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
    packed = _PackedSequences(symbols, offsets)
    _, scale = _forward(model, packed)
    return np.bincount(packed.sequences, np.log10(scale), minlength=len(offsets) - 1)


def expected_counts(
    model: HiddenMarkovModel, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[HiddenMarkovModel, float]:
    """Return the Baum-Welch expected counts and total log10 likelihood of non-empty sequences.

    The recursions use the model's floating-point precision.
    """
    packed = _PackedSequences(symbols, offsets)
    alpha, scale = _forward(model, packed)
    weighted_beta = _emission_probabilities(model, packed)
    transposed_transitions = model.moves.T.copy()
    weighted_beta /= scale[:, None]
    # Backward pass: multiply each scaled emission probability by its backward variable (beta).
    for (start, batch_size), (prev_start, _) in zip(
        packed.steps[:0:-1], packed.steps[-2::-1]
    ):
        prev_step = weighted_beta[prev_start : prev_start + batch_size]
        prev_step *= weighted_beta[start : start + batch_size].dot(
            transposed_transitions
        )

    first_step, later_steps = np.split(weighted_beta, [len(offsets) - 1])
    chunks = [slice(i, i + _STRETCH) for i in range(0, len(later_steps), _STRETCH)]
    predecessors = packed.predecessors()
    prev_alpha = alpha[: len(later_steps)]
    # Safe in place: rows only move to lower indices, so none is overwritten before it is read.
    for chunk in chunks:
        prev_alpha[chunk] = alpha.take(predecessors[chunk], axis=0)
    transitions = model.moves * (prev_alpha.T @ later_steps)
    # Multiply by the state priors given the preceding symbols to get the posteriors (gamma).
    first_step *= model.first
    for chunk in chunks:
        later_steps[chunk] *= prev_alpha[chunk] @ model.moves
    del alpha, prev_alpha, predecessors
    emissions = np.empty(model.emissions.shape, weighted_beta.dtype)
    for state_emissions, posteriors in zip(emissions, weighted_beta.T):
        state_emissions[:] = np.bincount(
            packed.symbols, posteriors, len(state_emissions)
        )
    log_likelihood = float(np.log10(scale).sum(dtype=float))
    return (
        HiddenMarkovModel(first_step.sum(axis=0, dtype=float), transitions, emissions),
        log_likelihood,
    )
