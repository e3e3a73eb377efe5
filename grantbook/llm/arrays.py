"""NumPy and Arrow helpers for code that runs on the executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Multipliers for the SplitMix64 finaliser.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Compute a bijective 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each element's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a single concatenated array of integers."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_overlapping_windows(
    starts: np.ndarray, width: int, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within each group. Input must be sorted by group keys and start.

    Returns the index of the first window in each merged span, and the end position of that span.
    """
    is_span_start = is_run_start(*group_keys)
    is_span_start[1:] |= np.diff(starts) > width
    return np.flatnonzero(is_span_start), starts[np.roll(is_span_start, -1)] + width


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Group ``values`` into ``row_count`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def build_span_array(starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array of (start, end) word positions."""
    return pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"]
    )
