"""NumPy helpers for ragged arrays: variable-length lists concatenated into one flat array."""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<BQ"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the spans and merge those that overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] >= ends[:-1]
    return starts[is_first], ends[np.roll(is_first, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def batch_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices with total weight up to ``max_weight``. Oversized elements get their own."""
    cum_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        max_end = (
            int(
                np.searchsorted(
                    cum_weights, cum_weights[start] + max_weight, side="right"
                )
            )
            - 1
        )
        end = max(max_end, start + 1)
        yield slice(start, end)
        start = end


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each list into one Arrow binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(
    packed: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_lists`` into values and offsets. Nulls become empty lists."""
    blobs = packed.fill_null(b"").to_numpy(zero_copy_only=False)
    values = np.frombuffer(b"".join(blobs), dtype)
    return (
        values,
        lengths_to_offsets(np.fromiter(map(len, blobs), np.int64)) // values.itemsize,
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd, byte-shuffling first to group repetitive bytes."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return struct.pack(_HEADER_FORMAT, *planes.shape) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def inflate(blob: bytes) -> np.ndarray:
    """Decompress the output of ``compress_ints`` into the original integers."""
    (width, length), compressed = (
        struct.unpack_from(_HEADER_FORMAT, blob),
        blob[struct.calcsize(_HEADER_FORMAT) :],
    )
    planes = np.frombuffer(pa.decompress(compressed, width * length, "zstd"), np.uint8)
    return (
        np.stack(planes.reshape(width, length), 1)
        .ravel()
        .view(f"<u{width}")
        .astype(np.int64)
    )


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group sorted spans of a flat array by list, as list-relative ``(start, end)`` structs."""
    span_offsets = np.searchsorted(starts, offsets)
    list_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - list_starts, ends - list_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)
