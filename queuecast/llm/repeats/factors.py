"""Build depth-limited suffix arrays and derive longest previous factor (LPF) arrays (Crochemore and Ilie, 2008)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    content: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes.

    Return the sort order and the length of each suffix's longest common prefix (LCP) with its predecessor.
    """
    windows = sliding_window_view(content, depth)
    order = np.argsort(windows[starts].view(f"S{depth}").ravel(), kind="stable")
    sorted_prefixes = windows[starts[order]]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, floor: int = 1
) -> np.ndarray:
    """Return each sorted suffix's longest match length with any suffix at a smaller position, or 0 if below `floor`.

    The longest match is always with the nearest smaller position on either side in the suffix array.
    """
    left_lengths = _match_with_previous_smaller(positions, lcp, floor)
    right_lengths = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], floor
    )[::-1]
    return np.maximum(left_lengths, right_lengths)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, floor: int
) -> np.ndarray:
    """Return each suffix's match length with the previous smaller position, using pointer jumping and a running minimum LCP."""
    previous = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= floor)
    while len(active):
        active = active[positions[previous[active]] > positions[active]]
        skipped = previous[active]
        match_lengths[active], previous[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            previous[skipped],
        )
        active = active[match_lengths[active] >= floor]
    return np.where(match_lengths >= floor, match_lengths, 0)
