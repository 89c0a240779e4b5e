"""Build suffix arrays by prefix doubling and find maximal repeats from their LCP intervals."""

from typing import NamedTuple

import numpy as np

from buyerlens.llm.arrays import run_start_mask


class Repeats(NamedTuple):
    """Maximal repeats: sequences that occur at least twice, and less often if extended.

    ``firsts`` holds one start offset per repeat. The spans from ``starts`` to ``ends`` are a subset
    of the occurrences that together cover all occurrences.
    """

    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its longest common prefix (LCP) array.

    ``lcp[k]`` is the common prefix length of suffix ``order[k]`` and its predecessor; the array has
    an extra trailing 0. Each doubling step sorts only the suffixes that are still tied, a set that
    shrinks quickly for natural-language text.
    """
    size = len(symbols)
    order = np.argsort(symbols)
    lcp = np.zeros(size + 1, np.int64)
    rank = np.full(size + 1, -1, np.int32)
    rank_by_length = {}
    tied = np.arange(size)
    keys = symbols[order]
    length = 1
    while len(tied):
        is_first = run_start_mask(keys)
        rank[order[tied]] = np.maximum.accumulate(tied * is_first)
        rank_by_length[length] = rank.copy()
        lcp[tied[~is_first]] = length
        tied = tied[~(is_first & np.roll(is_first, -1))]
        suffixes = order[tied]
        keys = rank[suffixes].astype(np.int64) * (size + 1) + rank[suffixes + length]
        key_order = np.argsort(keys)
        order[tied], keys, length = suffixes[key_order], keys[key_order], 2 * length

    # At this point each LCP value is rounded down to a power of two. Add the lower bits.
    for length, rank in reversed(rank_by_length.items()):
        idx = np.flatnonzero(lcp > length)
        lcp[idx] += length * (
            rank[order[idx - 1] + lcp[idx]] == rank[order[idx] + lcp[idx]]
        )
    return order, lcp


def maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find the maximal repeats of at least ``min_length`` symbols. Symbols must be non-negative.

    A right-maximal repeat corresponds to a suffix array interval bounded by smaller LCP values at
    both ends. It is also left-maximal if its suffixes are not all preceded by the same symbol.
    """
    order, lcp = suffix_array(symbols)
    is_long = lcp >= min_length
    indices = np.flatnonzero(is_long | np.roll(is_long, 1) | np.roll(is_long, -1))
    depths = lcp[indices]
    is_interior = is_long[indices]
    left_bounds = indices[_previous_smaller_indices(depths)[is_interior]]
    right_bounds = indices[::-1][
        _previous_smaller_indices(depths[::-1])[::-1][is_interior]
    ]

    bwt_run_ids = np.cumsum(run_start_mask(np.append(symbols, -1)[order - 1]))
    is_maximal = bwt_run_ids[right_bounds - 1] > bwt_run_ids[left_bounds]
    maximal_idx = indices[is_interior][is_maximal]
    intervals = np.unique((left_bounds * len(lcp) + right_bounds)[is_maximal])
    starts = np.concatenate([order[maximal_idx - 1], order[maximal_idx]])
    return Repeats(
        order[intervals // len(lcp)], starts, starts + np.tile(lcp[maximal_idx], 2)
    )


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each element, or -1 if none."""
    padded = np.append(-1, values)
    minima, width = {1: padded}, 1
    while 2 * width <= len(values):
        minima[2 * width] = np.minimum(minima[width], np.roll(minima[width], width))
        width *= 2
    idx = np.arange(len(values))
    for width, range_min in reversed(minima.items()):
        idx -= width * (range_min[idx] >= values)
    return idx - 1
