"""NumPy helpers for ragged arrays, stored as concatenated sequences with ``offsets`` marking where each one starts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers are odd so that they are invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first row and wherever any column differs from the previous row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def latest(flags: np.ndarray) -> np.ndarray:
    """Return the index of the last flagged row at or before each row, or 0 if there is none."""
    return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))


def lots(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive chunks whose total size, excluding each chunk's last row, is less than ``limit``."""
    chunk_starts = np.flatnonzero(
        mark_group_starts(lengths_to_offsets(sizes)[:-1] // limit)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every input bit affects the high bits."""
    values = values * _MIX_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    return values


def range_hashes(
    symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``symbols[start:end]``, in constant time per range using prefix sums."""
    powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers * symbols + powers, out=prefix_sums[1:])
    return mix_bits((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
