"""Apply ranked byte-pair encoding (BPE) merges to words using contiguous id and rank arrays."""

import heapq

import numpy as np
import pandas as pd

from buyerlens.llm.arrays import lengths_to_offsets, concat_ranges

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_PARTS = 64


class Merges:
    """BPE merge rules as rows of (left id, right id, merged id). Earlier rows have lower ranks."""

    def __init__(self, merges: np.ndarray) -> None:
        pairs = pd.Index(merges[:, 0].astype(np.int64) << 32 | merges[:, 1])
        is_last = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last]
        self._merged = merges[is_last, 2].astype(np.int32)
        self._never = len(self._merged)

    def apply(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each word. Input and output are flat token ids with word offsets.

        Within a word, the lowest-ranked pair merges first, with ties broken left to right.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = token_ids.astype(np.int32)
        counts = lengths.copy()
        for word in np.flatnonzero(lengths > SHORT_WORD_PARTS):
            merged = self._merge_long(tokens[starts[word] : offsets[word + 1]])
            tokens[starts[word] : starts[word] + len(merged)], counts[word] = (
                merged,
                len(merged),
            )
        self._merge_short(tokens, starts, lengths, counts)
        return tokens[concat_ranges(starts, counts)], lengths_to_offsets(counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, self._never, indices).astype(np.int32)

    def _merge_short(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Merge short words in place, vectorized over all words with ``width`` tokens left.

        Each word is a row in two matrices: ``ids`` holds its tokens, and ``ranks`` the rank of the
        pair starting at each token. A merge shortens a row by one token, so the next iteration
        processes it together with the words that started at that length.
        """
        initial_ranks = self._ranks(tokens, np.roll(tokens, -1))
        initial_ranks[starts + lengths - 1] = self._never
        max_length = int(lengths[lengths <= SHORT_WORD_PARTS].max(initial=0))
        words = np.empty(0, np.int64)
        ids = ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            positions = starts[new_words, None] + columns
            words = np.concatenate([words, new_words])
            ids, ranks = np.vstack([ids, tokens[positions]]), np.vstack(
                [ranks, initial_ranks[positions]]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            is_done = min_ranks == self._never
            tokens[starts[words[is_done], None] + columns] = ids[is_done]
            counts[words[is_done]] = width

            # Merge the pair: drop the left token and replace the right one with the merged id.
            keep_mask = ~is_done[:, None] & (columns != merge_pos[:, None])
            words, merge_pos, min_ranks = (
                words[~is_done],
                merge_pos[~is_done],
                min_ranks[~is_done],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(words), width - 1)
                for matrix in (ids, ranks)
            )
            ids[np.arange(len(words)), merge_pos] = self._merged[min_ranks]
            for pair_pos in merge_pos - 1, merge_pos:
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[rows]
                ranks[rows, left] = self._ranks(ids[rows, left], ids[rows, left + 1])

    def _merge_long(self, token_ids: np.ndarray) -> list[int]:
        """Merge one long word using a doubly linked list of tokens and a min-heap of pair ranks."""
        ids, end = token_ids.tolist(), len(token_ids)
        ranks = [*self._ranks(token_ids[:-1], token_ids[1:]).tolist(), self._never]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != self._never
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = (
                int(self._merged[rank]),
                None,
                self._never,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in {prev_pos[pos], pos} - {-1}:
                pair = (
                    ids[left] << 32 | ids[next_pos[left]]
                    if next_pos[left] < end
                    else -1
                )
                ranks[left] = (
                    self._pairs.get_loc(pair) if pair in self._pairs else self._never
                )
                if ranks[left] != self._never:
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in ids if token is not None]
