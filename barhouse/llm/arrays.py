"""NumPy helpers for ragged data stored as flat arrays, with one contiguous segment per row."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for each ``i``."""
    offsets = counts_to_offsets(counts)
    values = np.repeat(starts - offsets[:-1], counts)
    values += np.arange(offsets[-1])
    return values


def segment_sums(
    values: np.ndarray, counts: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(counts), *values.shape[1:]), dtype or values.dtype)
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0], dtype=sums.dtype
    )
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of entries that differ from the previous entry in any column. The first is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sort_unique_segments(
    values: np.ndarray, counts: np.ndarray, bits: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment of ``bits``-wide unsigned values. Return the new values and counts."""
    offsets = counts_to_offsets(counts)
    if bits + len(counts).bit_length() <= 64:
        # A single sort handles all segments when the segment index fits in the unused high bits.
        sorted_values = (
            np.repeat(np.arange(len(counts), dtype=np.uint64) << bits, counts) | values
        )
        sorted_values.sort()
        sorted_values &= np.uint64((1 << bits) - 1)
    else:
        sorted_values = values.copy()
        for start, end in pairwise(offsets.tolist()):
            sorted_values[start:end].sort()
    is_first = changes(sorted_values)
    is_first[offsets[:-1][counts > 0]] = True
    return sorted_values[is_first], segment_sums(is_first, counts, np.int64)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
