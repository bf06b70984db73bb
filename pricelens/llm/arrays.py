"""NumPy utilities for hashes and ragged arrays, which are stored as flat values plus segment offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive independent hashes for each integer salt."""
    return mix64(hashes + (np.atleast_1d(salts) + 1).astype(np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and position within its segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def expand_segments_in_chunks(
    lengths: np.ndarray, step: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``expand_segments`` results in chunks of about ``step`` elements, split at segment boundaries."""
    chunk_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(lengths)[:-1] // step)
    )
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(lengths)]):
        segment_ids, positions = expand_segments(lengths[start:end])
        yield start + segment_ids, positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_ids = np.flatnonzero(np.diff(offsets))
    sums[nonempty_ids] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty_ids], dtype=dtype
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted hashes.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of its hash.
    Hashes that differ only in those bits are rare, and a second sort corrects their order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        corrected_order = np.argsort(hashes, kind="stable")
        return order[corrected_order], hashes[corrected_order]
    return order, hashes


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:size] > 0


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``sorted_keys``, or -1 if missing. Queries are sorted first for cache locality."""
    indices = np.full(len(queries), -1)
    if len(sorted_keys):
        order = np.argsort(queries)
        sorted_queries = queries[order]
        candidates = np.minimum(
            np.searchsorted(sorted_keys, sorted_queries), len(sorted_keys) - 1
        )
        indices[order] = np.where(
            sorted_keys[candidates] == sorted_queries, candidates, -1
        )
    return indices


def max_abs(values: np.ndarray) -> int:
    """Return the maximum absolute value in an integer array."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment as one binary value so that Spark can transfer it without per-element processing."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary or string column into a flat ``dtype`` array and segment offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
