"""Shingle sets, SuperMinHash signatures (Ertl, 2017), and locality-sensitive hashing (LSH) bands."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyloom.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    grouped,
    mix64,
    get_parent_indices,
    scale_to_range,
    segment_sum,
)
from keyloom.llm.words import split_words


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles of `shingle_size` words, and the bounds of each set.

    A-Z is lowercased. A shorter text yields one shingle of all its words, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    remaining = words.remaining()
    shingles = hashes
    for offset in range(1, shingle_size):
        shingles = combine_hashes(
            shingles, np.roll(hashes, -offset) * (remaining > offset)
        )
    is_shingle_start = (remaining >= shingle_size) | (words.places() == 0)
    shingles = shingles[is_shingle_start]
    text_indices = words.owners()[is_shingle_start]
    order, group_bounds = grouped(combine_hashes(shingles, text_indices))
    unique_idx = np.sort(order[group_bounds[:-1]])
    return shingles[unique_idx], lengths_to_bounds(
        np.bincount(text_indices[unique_idx], minlength=len(texts))
    )


def compute_set_fingerprints(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return two order-independent 64-bit hashes per set."""
    return np.column_stack(
        [segment_sum(elements, bounds), segment_sum(mix64(elements), bounds)]
    )


def super_minhash(
    elements: np.ndarray, bounds: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute one signature per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element permutes the slots, seeded by its hash, and generates a value between j and j + 1 for the slot
    of rank j. Each slot keeps its minimum. No element can rank two slots first, so the slots are negatively
    correlated, which reduces the variance of the estimate. Each permutation step is vectorized over all
    elements, and a set stops once all its slots are filled, since later ranks cannot produce lower values.
    """
    signatures = np.full((len(bounds) - 1, signature_size), np.inf)
    set_indices = get_parent_indices(bounds)
    permutations = None
    for rank in range(signature_size):
        hashes = combine_hashes(elements, rank)
        slots = swap_indices = rank + scale_to_range(hashes, signature_size - rank)
        if permutations is not None:
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_indices * signature_size + slots,
            rank + hashes.astype(np.uint32) / 2**32,
        )

        is_active = np.isinf(signatures.max(axis=1))[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        if not len(elements):
            break
        if permutations is None:
            # Large sets finish in the first step, so allocate permutations only for the remaining elements.
            permutations = np.tile(
                np.arange(signature_size, dtype=np.min_scalar_type(signature_size)),
                len(elements),
            )
            offsets = np.arange(len(elements)) * signature_size
            permutations[offsets + swap_indices[is_active]] = 0
        else:
            offsets = offsets[is_active]
    return signatures


def rows_per_band(signature_size: int, threshold: float, miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at `threshold` is at most `miss_rate`."""
    valid_sizes = [
        rows
        for rows in range(1, signature_size + 1)
        if (1 - threshold**rows) ** (signature_size // rows) <= miss_rate
    ]
    if not valid_sizes:
        raise ValueError(
            f"a signature of {signature_size} slots is too short for a threshold of {threshold}"
        )
    return max(valid_sizes)


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return one hash per band of `band_size` slots for each signature."""
    num_bands = signatures.shape[1] // band_size
    slot_hashes = combine_hashes(
        mix64(signatures.view(np.uint64)[:, : num_bands * band_size]),
        np.arange(num_bands * band_size),
    )
    return slot_hashes.reshape(-1, num_bands, band_size).sum(axis=2)
