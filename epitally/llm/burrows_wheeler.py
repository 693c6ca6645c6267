"""Repeated substring detection within a block of bytes, using the Burrows-Wheeler transform (BWT).

Longest common prefixes (LCP) of adjacent sorted rotations are computed in order of increasing
length by breadth-first backward extension of intervals (based on Beller, Gog, Ohlebusch and
Schnattinger, 2013). The search stops at the minimum match length: any rotations not yet
distinguished share a repeated substring.
"""

import numpy as np

from epitally.llm.texts import sliding_integer_view, concat_ranges, run_start_mask

_INITIAL_SORT_DEPTH = 5


def mark_repeated_substrings(
    data: np.ndarray, start_mask: np.ndarray, length: int
) -> np.ndarray:
    """Mark positions in ``start_mask`` whose next ``length`` bytes also occur at an earlier one."""
    order = sort_rotations(data, length)
    lcp = compute_bounded_lcp(data[order - 1], length)
    positions = np.where(start_mask[order], order, len(data))
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(lcp < length))
    is_duplicate = start_mask.copy()
    is_duplicate[first_positions[first_positions < len(data)]] = False
    return is_duplicate


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all rotations, sorted by at least their first ``depth`` bytes."""
    size = len(data)
    prefixes = sliding_integer_view(np.resize(data, size + _INITIAL_SORT_DEPTH), ">u8")[
        :size
    ]
    keys = (prefixes >> np.uint64(64 - 8 * _INITIAL_SORT_DEPTH)).view(np.int64)
    sorted_depth = _INITIAL_SORT_DEPTH
    ranks = np.empty(size, np.int32)
    while True:
        order, keys = _sort_with_indices(keys)
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys), dtype=np.int32)
        keys = ranks.astype(np.int64) << size.bit_length() | np.roll(
            ranks, -sorted_depth
        )
        sorted_depth *= 2


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``limit``."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_run_start = run_start_mask(bwt[symbol_order])
    # Per row: the LF mapping, and the previous and next rows with the same BWT symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    prev_occurrence[symbol_order] = np.where(is_run_start, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.where(
        np.roll(is_run_start, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(limit):
        # A symbol's first and last occurrences in an interval bound its backward extension.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == limit
        starts, ends = starts[is_new], ends[is_new]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys; much faster if a key and index fit in one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits
