"""Shingling, bottom-k sketches and near-duplicate matching within a bounded number of sets.

All shingles use the same hash function, and a sketch retains a set's k smallest hashes. The k
smallest hashes across two sketches are a uniform sample of the two sets' union, so the fraction
present in both estimates the Jaccard similarity (Broder, "On the resemblance and containment
of documents", 1997).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from buyerlens.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
)
from buyerlens.llm.words import sequence_hashes, split_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent`` percent. The sketches' false negative probability is
    below ``miss_chance``, and zero if both sets are smaller than ``sketch_size``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words < 256 and 1 <= self.min_percent <= 100):
            raise ValueError(
                "shingle_words must be from 1 to 255, and min_percent from 1 to 100."
            )
        if self._fewest_by_chance < 1:
            raise ValueError(
                "sketch_size is too small for this similarity and miss_chance."
            )

    @cached_property
    def _fewest_by_chance(self) -> int:
        """The binomial ``miss_chance`` quantile of the overlap in a full sample of the union."""
        k = self.sketch_size
        p = Fraction(self.min_percent, 100)
        cdf = accumulate(math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k))
        return sum(probability <= self.miss_chance for probability in cdf)

    def fewest_shared(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs with a near-duplicate in the union's sketch."""
        exact_bound = -(-set_sizes * self.min_percent // 100)
        max_unshared = set_sizes * (100 - self.min_percent) // self.min_percent
        sampled_bound = np.maximum(
            self.sketch_size - max_unshared, self._fewest_by_chance
        )
        return np.minimum(exact_bound, sampled_bound)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct shingle hashes per text. A text under ``width`` words is one shingle."""
    words = split_words(texts, lower=True)
    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    hashes = sequence_hashes(
        words.hashes(), starts, starts + widths.repeat(shingle_counts)
    )
    sorted_hashes = map(
        np.sort,
        np.split(hashes.view(np.int64), lengths_to_offsets(shingle_counts)[1:-1]),
    )
    return [values[run_start_mask(values)] for values in sorted_hashes]


class NearDuplicateMatcher:
    """Finds near-duplicates among sorted, non-empty sets concatenated in ``values``."""

    def __init__(
        self, values: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
    ) -> None:
        self._values = values
        self._offsets = offsets
        self._similarity = config
        self._sizes = np.diff(offsets)
        self._fewest = config.fewest_shared(self._sizes)
        self._sketch_sizes = np.minimum(self._sizes, config.sketch_size)
        self._sketch_offsets = lengths_to_offsets(self._sketch_sizes)
        sketch_hashes = values[concat_ranges(offsets[:-1], self._sketch_sizes)]
        _, self._sketches, self._list_sizes = np.unique(
            sketch_hashes, return_inverse=True, return_counts=True
        )
        self._list_offsets = lengths_to_offsets(self._list_sizes)
        self._lists = parent_indices(self._sketch_sizes)[np.argsort(self._sketches)]

    def near_copies(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the set indices in ``candidates`` that are near-duplicates of ``query_idx``."""
        for predicate in self._overlap_enough, self._are_estimated_near, self._are_near:
            if len(candidates):
                candidates = candidates[predicate(query_idx, candidates)]
        return candidates

    def _sketch(self, set_idx: int) -> np.ndarray:
        return self._sketches[
            self._sketch_offsets[set_idx] : self._sketch_offsets[set_idx + 1]
        ]

    def _suffices(
        self, overlap: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap >= np.maximum(self._fewest[query_idx], self._fewest[candidates])

    def _overlap_enough(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Check whether each candidate shares enough posting lists with the query sketch."""
        sketch = self._sketch(query_idx)
        postings = self._lists[
            concat_ranges(self._list_offsets[sketch], self._list_sizes[sketch])
        ]
        return self._suffices(
            np.bincount(postings, minlength=len(self._sizes))[candidates],
            query_idx,
            candidates,
        )

    def _are_estimated_near(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Check each candidate's overlap within the k smallest values of the sketches' union."""
        sketch = self._sketch(query_idx)
        sizes = self._sketch_sizes[candidates]
        candidate_values = self._sketches[
            concat_ranges(self._sketch_offsets[candidates], sizes)
        ]
        query_rank = np.searchsorted(sketch, candidate_values)
        is_shared = sketch.take(query_rank, mode="clip") == candidate_values
        offsets = lengths_to_offsets(sizes)
        cum_unshared = lengths_to_offsets(~is_shared)
        union_rank = (
            query_rank + cum_unshared[:-1] - cum_unshared[offsets[:-1]].repeat(sizes)
        )
        is_sampled = union_rank < self._similarity.sketch_size
        return self._suffices(
            list_sums(is_shared & is_sampled, offsets), query_idx, candidates
        )

    def _are_near(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Verify each candidate using the exact Jaccard similarity of the full sets."""
        query_values = self._values[
            self._offsets[query_idx] : self._offsets[query_idx + 1]
        ]
        sizes = self._sizes[candidates]
        candidate_values = self._values[concat_ranges(self._offsets[candidates], sizes)]
        is_shared = (
            query_values.take(
                np.searchsorted(query_values, candidate_values), mode="clip"
            )
            == candidate_values
        )
        overlap = list_sums(is_shared, lengths_to_offsets(sizes))
        return 100 * overlap >= self._similarity.min_percent * (
            len(query_values) + sizes - overlap
        )
