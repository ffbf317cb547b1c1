"""Bucket suffixes so that all suffixes with the same prefix land in the same bucket.

The bucket key is the suffix's anchor, or minimizer: the minimum n-gram hash within its first `length` bytes
(Schleimer et al., 2003). Adjacent suffixes usually share an anchor, so each run is stored as one row, a fragment.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from queuecast.llm.batches import expand_ranges

MAX_SUFFIXES = 256
BYTES_PER_BATCH = 1 << 16
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Runs of consecutive suffixes that share an anchor.

    `owner` is the text index, `start` the offset within that text and `suffixes` the run length. `echoes` is
    true if the anchor occurs more than once in the fragment.
    """

    owner: np.ndarray
    start: np.ndarray
    suffixes: np.ndarray
    anchor: np.ndarray
    echoes: np.ndarray


def split_into_fragments(
    content: np.ndarray, text_lengths: np.ndarray, length: int
) -> Fragments:
    """Split the concatenated texts in `content` into fragments covering every suffix of at least `length` bytes."""
    text_starts = text_lengths.cumsum() - text_lengths
    ngram_size = 2 ** int(np.log2(max(length // 3, 1)))
    batches = [
        Fragments(
            *(
                np.zeros(0, dtype)
                for dtype in (np.int64, np.int64, np.int64, np.int64, bool)
            )
        )
    ]
    for batch_start in range(0, len(content) - length + 1, BYTES_PER_BATCH):
        ngram_hashes = _hash_windows(
            content[batch_start : batch_start + BYTES_PER_BATCH + length - 1],
            ngram_size,
        )
        anchor_positions = _find_minimizer_positions(
            ngram_hashes, length - ngram_size + 1
        )
        anchors = ngram_hashes.take(anchor_positions)
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            text_starts[
                slice(
                    *text_starts.searchsorted([batch_start, batch_start + len(anchors)])
                )
            ]
            - batch_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        fragments_per_run = -(-np.diff(run_starts, append=len(anchors)) // MAX_SUFFIXES)
        fragment_starts = run_starts.repeat(
            fragments_per_run
        ) + MAX_SUFFIXES * expand_ranges(np.zeros_like(run_starts), fragments_per_run)

        text_indices = (
            text_starts.searchsorted(batch_start + fragment_starts, "right") - 1
        )
        offsets = batch_start + fragment_starts - text_starts[text_indices]
        suffix_counts = np.minimum(
            np.diff(fragment_starts, append=len(anchors)),
            text_lengths[text_indices] - length + 1 - offsets,
        )
        has_repeated_anchor = (
            anchor_positions[fragment_starts]
            != anchor_positions[fragment_starts + suffix_counts.clip(1) - 1]
        )
        fragments = Fragments(
            text_indices,
            offsets,
            suffix_counts,
            anchors[fragment_starts].view(np.int64),
            has_repeated_anchor,
        )
        batches.append(Fragments(*(column[suffix_counts > 0] for column in fragments)))
    return Fragments(*map(np.concatenate, zip(*batches)))


def _hash_windows(content: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` bytes."""
    return (
        _reduce_sliding_windows(content.astype(np.uint64), window_size, _combine_hashes)
        * HASH_MULTIPLIER
    )


def _find_minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window, comparing only the high bits."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    return (_reduce_sliding_windows(packed, window_size, np.minimum) & index_mask).view(
        np.int64
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values with `combine`, doubling the covered width on each pass."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
