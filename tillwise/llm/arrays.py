"""NumPy and Arrow helpers for code that runs on executors.

Ragged lists are stored as one flat array plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_at(seeds: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Return the value at position ``index`` in each seed's SplitMix64 sequence."""
    return mix64(seeds + (index + 1).astype(np.uint64) * GOLDEN_GAMMA)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The running time is independent of ``width``."""
    num_windows = len(hashes) - width + 1
    if num_windows <= 0:
        return hashes[:0]
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    return mix64(
        (prefix_sums[width:] - prefix_sums[:num_windows])
        * np.cumprod(np.full(num_windows, inverse))
    )


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``ufunc``, either ``np.minimum`` or ``np.maximum``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened value, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_matrix(
    lists: pa.ListArray | pa.ChunkedArray, dtype: type, width: int | None = None
) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to ``width`` (by default the longest list's length)."""
    values = pc.list_flatten(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width or 1)), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def to_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size in bytes and by row count to bound task memory. A single text is never split."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            chunk = batch.slice(start, min(max(rows_within_limit, 1), max_rows))
            yield chunk
            start += len(chunk)
        # Python workers are reused across tasks, so Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. The input must be sorted by that column."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*run_starts(batch[key].to_numpy()), len(batch)]
            ):
                yield batch.slice(start, end - start)

    for _, slices in groupby(iter_runs(), lambda run: run[key][0].as_py()):
        yield pa.concat_batches(list(slices))
