"""NumPy helpers for ragged arrays, 64-bit hashes and conversion to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values. Distinct inputs never collide."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, which must be sorted by start. Spans that are only adjacent are not merged."""
    max_ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up each query key in the sorted `keys` and return its value, or `default` if it is absent."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices by total size. A slice may exceed `limit` by less than the size of one element."""
    bounds = [*run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array, which Spark transfers without per-element overhead."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string column, which must not contain nulls."""
    blobs = column.cast(pa.large_binary())
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
