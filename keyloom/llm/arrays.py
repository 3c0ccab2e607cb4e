"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets.

List i of a ragged array is `values[offsets[i]:offsets[i + 1]]`. Function names refer to the offsets as bounds.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine a hash with an integer or another hash. The result depends on argument order."""
    return mix64(
        first * GOLDEN_GAMMA + np.asarray(second).astype(np.uint64, copy=False)
    )


def scale_to_range(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to `[0, num_buckets)` using its high 32 bits, preserving sort order."""
    return (((hashes >> 32) * num_buckets) >> 32).view(np.int64)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute `values % divisor` using floor division, which is much faster in NumPy."""
    return values - values // divisor * divisor


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes starting at each position, zero-padding the end."""
    windows = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        windows = combine_hashes(windows[:-step], windows[step:])
        current_width = current_width + step
    return windows


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_bounds(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. Booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the offsets of each group of equal keys in sorted order."""
    order = np.argsort(keys)
    return order, run_bounds(keys[order])


def grouped_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group like `grouped`, optimized for uniformly distributed uint64 hashes.

    `sort` is several times faster than `argsort`, so each hash's index is packed into its low bits before sorting.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    # The few hashes that differ only in their low bits may still be out of order.
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order.take(permutation)
        sorted_hashes = sorted_hashes.take(permutation)
    return order, run_bounds(sorted_hashes)


def unique_index_and_inverse(
    keys: np.ndarray, group_fn: Callable = grouped
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in sorted key order, and the inverse mapping from elements to those keys."""
    order, run_offsets = group_fn(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = get_parent_indices(run_offsets)
    return order[run_offsets[:-1]], inverse


def frequencies(keys: np.ndarray) -> np.ndarray:
    """Return the total occurrence count of the key at each position."""
    order, run_offsets = grouped(keys)
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(np.diff(run_offsets), np.diff(run_offsets))
    return counts


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's value by binary search, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return values[indices] * (sorted_keys[indices] == keys)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. Spark has no unsigned types, so unsigned NumPy values are reinterpreted as signed."""
    if isinstance(values, np.ndarray) and values.dtype.kind == "u":
        values = values.view(f"i{values.itemsize}")
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column, treating null lists as empty."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )
