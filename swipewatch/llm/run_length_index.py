"""A run-length Burrows-Wheeler (BWT) index sampled at run boundaries, based on Gagie, Navarro and Prezza's r-index."""

from __future__ import annotations

import numpy as np

from swipewatch.llm.arrays import mark_group_starts, latest, lengths_to_offsets


class RunLengthIndex:
    """An index over byte strings, each occurring ``copies`` times, with size proportional to the number of BWT runs.

    Duplicate strings lengthen existing runs without adding new ones, so only the distinct strings are sorted.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        num_strings = len(copies)
        # Terminate each string with a unique sentinel that sorts before all bytes, so matches cannot span strings.
        text = np.insert(
            data.astype(np.int32) + num_strings, offsets[1:], np.arange(num_strings)
        )
        suffix_array = build_suffix_array(text)
        bwt = np.maximum(text[suffix_array - 1] - num_strings, -1).astype(np.int16)
        run_bounds = np.append(np.flatnonzero(mark_group_starts(bwt)), len(text))
        self._offsets = offsets
        self._end_rows = lengths_to_offsets(copies)[:-1]
        self._run_starts = lengths_to_offsets(
            np.repeat(copies, np.diff(offsets) + 1)[suffix_array]
        )[run_bounds]

        # LF mapping sends each run to a contiguous row range, given by its position among the runs sorted by symbol.
        run_order = np.argsort(bwt[run_bounds[:-1]], kind="stable")
        self._targets, self._above, self._below = np.zeros(
            (3, len(run_order)), np.int64
        )
        self._targets[run_order] = lengths_to_offsets(
            np.diff(self._run_starts)[run_order]
        )[:-1]

        # The mapping gives a run's first and last rows new neighbours. Compute their LCPs from the boundary samples.
        first_samples = suffix_array[run_bounds[:-1]]
        last_samples = suffix_array[run_bounds[1:] - 1]
        lcp = _common_prefix_lengths(
            text, last_samples[run_order[:-1]] - 1, first_samples[run_order[1:]] - 1
        )
        self._above[run_order[1:]] = self._below[run_order[:-1]] = lcp

    @property
    def run_count(self) -> int:
        """The number of runs in the BWT."""
        return len(self._targets)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte position, the length of the longest substring starting there that occurs elsewhere.

        All strings are scanned backwards in lockstep. The longest match is always in an adjacent row: the longest
        common prefix (LCP) grows by one per step inside a run and resets to the sampled value at a run boundary.
        """
        lengths = np.diff(self._offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        rows = self._end_rows[longest_first]
        positions = self._offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        match_lengths = np.zeros(self._offsets[-1], np.int32)
        for num_active in np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        ).tolist():
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            next_run = self._run_starts.searchsorted(rows, "right")
            run = next_run - 1
            offset_in_run = rows - self._run_starts[run]
            lcp_above = np.where(
                offset_in_run, lcp_above[:num_active] + 1, self._above[run]
            )
            lcp_below = np.where(
                rows + 1 < self._run_starts[next_run],
                lcp_below[:num_active] + 1,
                self._below[run],
            )
            rows = self._targets[run] + offset_in_run
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
        return match_lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(text)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = text.astype(np.int64)
    radix = max(size, int(text.max(initial=0)) + 1)
    prefix_length = 1
    while len(tied):
        positions = suffix_array[tied]
        keys = rank[positions] * radix + rank.take(
            positions + prefix_length, mode="clip"
        )
        order = _fast_argsort(keys)
        suffix_array[tied] = positions = positions[order]
        is_group_start = mark_group_starts(keys[order])
        rank[positions] = tied[latest(is_group_start)]
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length = 2 * prefix_length
    return suffix_array


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute ``argsort``, several times faster when each key can be packed with its index into one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        lengths[active_pairs] = offset
        matching = np.flatnonzero(text[left + offset] == text[right + offset])
        active_pairs = active_pairs[matching]
        left = left[matching]
        right = right[matching]
        offset = offset + 1
    return lengths
