"""NumPy and Arrow helpers for processing batches within a task.

A *ragged* array is a flat array with `offsets`: segment i is `values[offsets[i] : offsets[i + 1]]`.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add, dtype=np.int64
) -> np.ndarray:
    """Reduce each segment with `ufunc` (sum by default). Empty segments yield zero."""
    reduced = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return reduced


def segment_value_counts(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their counts within the segment, and the new offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    run_boundaries = np.flatnonzero(is_boundary)
    return (
        values[run_boundaries[:-1]],
        np.diff(run_boundaries),
        np.searchsorted(run_boundaries, offsets),
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of `counts` for each."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts, len(unique_keys)).astype(np.int64)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of `window_size` hashes into one 64-bit hash."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + num_windows]
        combined *= HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's bytes into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_segments(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets; the inverse of `pack_segments`."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets_buffer, data = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def scattered(values: pa.Array, positions: np.ndarray, length: int) -> pa.Array:
    """Return an array of size `length` with `values` at `positions` and nulls elsewhere."""
    take_indices = np.full(length, -1)
    take_indices[positions] = np.arange(len(positions))
    return values.take(pa.array(take_indices, mask=take_indices < 0))


def find_hashes(
    sorted_hashes: np.ndarray, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `query_hashes` found in `sorted_hashes`, and their indices in `sorted_hashes`."""
    # Prefilter on the leading bits to reject most misses before the slower binary search.
    prefix_bits = min(len(sorted_hashes).bit_length() + 4, 24)
    shift = np.uint64(64 - prefix_bits)
    has_prefix = np.zeros(1 << prefix_bits, bool)
    has_prefix[(sorted_hashes >> shift).view(np.int64)] = True
    candidates = np.flatnonzero(has_prefix[(query_hashes >> shift).view(np.int64)])
    positions = np.searchsorted(sorted_hashes[:-1], query_hashes[candidates])
    is_match = sorted_hashes[positions] == query_hashes[candidates]
    return candidates[is_match], positions[is_match]
