"""Recompression: parse word sequences so that identical passages get identical symbols.

Two kinds of round alternate. Run compression replaces each run of a symbol with a new symbol. Pair
compression labels each symbol left or right, and replaces each left-right pair with a new symbol
(Jeż, "Recompression: a simple and powerful technique for word equations", 2016). Symbol names and
labels are derived from content hashes, so all tasks agree on them without communicating.

Whether a symbol is created depends only on a few surrounding words, called its context. A symbol
is interior to a window that contains its whole context, and so appears in every occurrence of
that window.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from buyerlens.llm.arrays import mix64, run_start_mask, concat_ranges
from buyerlens.llm.words import sequence_hashes


class Symbols(NamedTuple):
    """Symbol hashes (``names``) in text order, each with the word span of its context."""

    names: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def compress_runs(level: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol. Return the next level and its new symbols' indices."""
    starts = np.flatnonzero(run_start_mask(level.names))
    ends = np.append(starts[1:], len(level.names))
    hashes = level.names[starts]
    run_idx = np.flatnonzero(ends - starts > 1)
    hashes[run_idx] = mix64(
        mix64(hashes[run_idx]) + (ends[run_idx] - starts[run_idx]).astype(np.uint64)
    )
    # The context includes both neighbours, because they determine the run's boundaries.
    return _build_parent_symbols(level, hashes, starts - 1, ends), run_idx


def compress_pairs(level: Symbols, seed: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair. Return the next level and its new symbols' indices."""
    is_left = (level.names >> seed) & 1 == 1
    is_pair_start = is_left & np.append(~is_left[1:], False)
    first_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    is_pair = is_pair_start[first_idx]
    last_idx = first_idx + is_pair
    hashes = level.names[first_idx]
    pair_idx = np.flatnonzero(is_pair)
    hashes[pair_idx] = mix64(mix64(hashes[pair_idx]) ^ level.names[last_idx[pair_idx]])
    # An unpaired symbol's context includes the neighbour it would otherwise have paired with.
    return (
        _build_parent_symbols(
            level, hashes, first_idx - ~is_left[first_idx], last_idx + is_left[last_idx]
        ),
        pair_idx,
    )


def _build_parent_symbols(
    level: Symbols, hashes: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Symbols:
    """Build symbols whose contexts span those of ``level`` from ``first`` to ``last``.

    An index just outside ``level`` extends the context past that end of the input.
    """
    starts = np.append(level.context_starts, -1)
    ends = np.append(level.context_ends, level.context_ends[-1] + 1)
    return Symbols(hashes, starts[first], ends[last])


def iter_compound_symbols(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield each round's new symbols whose context is at most ``window`` words long."""
    positions = np.arange(len(word_hashes))
    level = Symbols(word_hashes, positions, positions + 1)
    # Symbols grow by a third with each pair round, and a context is about six symbols long.
    for seed in range(max(1, math.ceil(math.log(window / 6, 4 / 3)))):
        runs, run_idx = compress_runs(level)
        level, pair_idx = compress_pairs(runs, seed)
        for symbols in runs.take(run_idx), level.take(pair_idx):
            yield symbols.take(
                np.flatnonzero(symbols.context_ends - symbols.context_starts <= window)
            )


def select_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return an anchor per window start: a hash of a high-level interior symbol and its context.

    The choice depends only on the window's words, so identical windows get identical anchors.
    Symbols whose context spans at least half a window are preferred, as they rarely match by
    chance. Ties are broken by symbol hash, so adjacent windows usually share an anchor. A window
    with no interior symbol, such as a single repeated word, uses its own hash as the anchor.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    symbols = Symbols(
        *map(np.concatenate, zip(*iter_compound_symbols(word_hashes, window)))
    )
    widths = symbols.context_ends - symbols.context_starts
    scores = np.minimum(widths, window // 2) << 23 | (symbols.names >> 41).astype(
        np.int64
    )
    min_starts = np.maximum(symbols.context_ends - window, 0)
    n_windows = np.maximum(symbols.context_starts - min_starts + 1, 0)
    candidates = scores << 32 | np.arange(len(scores))
    best = np.full(len(word_hashes), -1)
    np.maximum.at(
        best, concat_ranges(min_starts, n_windows), candidates.repeat(n_windows)
    )

    selected = best[starts]
    is_missing = selected < 0
    run_starts = np.flatnonzero(run_start_mask(selected) | is_missing)
    anchors = Symbols(
        np.zeros(len(run_starts), np.uint64),
        starts[run_starts],
        starts[run_starts] + window,
    )
    has_symbol = ~is_missing[run_starts]
    for column, values in zip(
        anchors, symbols.take(selected[run_starts][has_symbol] & 0xFFFFFFFF)
    ):
        column[has_symbol] = values
    context_hashes = sequence_hashes(
        word_hashes, anchors.context_starts, anchors.context_ends
    )
    return np.repeat(
        anchors.names ^ context_hashes, np.diff(run_starts, append=len(starts))
    )
