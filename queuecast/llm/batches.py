"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices with a total size of about `limit` each. Only a slice's last item can push it over."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(offsets // limit).tolist())
    )


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of about `max_bytes` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Expand each range to `start, start + 1, ..., start + count - 1` and concatenate the results."""
    offsets = np.cumsum(counts, dtype=np.int64) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each key value with an iterator over its batches. The input must be sorted by the integer column `key`."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(find_run_boundaries(keys).tolist()):
                yield int(keys[start]), batch[start:end]

    for value, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer column `key` so that no group is split. The caller must bound group sizes."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = int(find_run_boundaries(batch[key].to_numpy())[-2])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
