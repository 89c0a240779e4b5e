"""Split a batch of UTF-8 texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from buyerlens.llm.arrays import mix64, lengths_to_offsets, pack_lists, concat_ranges

# Sets of word separator bytes. All are ASCII, so multi-byte characters are never split.
LINE_BREAK = b"\n"
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``raw[starts[i]:ends[i]]``. Text ``t`` begins at byte ``byte_offsets[t]`` and
    contains the words from ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    raw: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        word_bytes = np.frombuffer(self.raw.translate(None, self.separators), np.uint8)
        return pack_lists(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch vocabulary."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def numbered_per_text(self) -> np.ndarray:
        """Return an id for each word, shared only by identical words in the same text."""
        word_ids, vocab = self.numbered()
        return (
            np.repeat(np.arange(len(self.counts)) * len(vocab), self.counts) + word_ids
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_ids, vocab = self.numbered()
        words = vocab.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))[
            word_ids
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window and the count per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), window_counts


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split binary texts on ``separators`` (must include newline); ``lower`` lowercases A-Z."""
    blobs = texts.fill_null(b"").to_numpy(zero_copy_only=False)
    raw = LINE_BREAK.join([b"", *blobs, b""])
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    byte_offsets = lengths_to_offsets(np.fromiter(map(len, blobs), np.int64) + 1) + 1
    offsets = np.searchsorted(starts, byte_offsets)
    return TokenizedTexts(
        raw.lower() if lower else raw, separators, starts, ends, offsets, byte_offsets
    )


def sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit rolling hash of each word span, independent of where the span starts.

    Intended for spans shorter than 256 words.
    """

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes) + 1, base, np.uint64))

    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers(_HASH_BASE)[:-1], out=sums[1:])
    return mix64(
        (sums[ends] - sums[starts]) * powers(pow(_HASH_BASE, -1, 2**64))[starts]
    )
