"""Substring deduplication: remove every long byte string that occurs more than once in a corpus.

No corpus-wide suffix array is built. Suffixes can only match within the same anchor bucket, so singleton buckets
are skipped, and identical fragments are deduplicated by hash before their bytes are shuffled. The remaining
suffixes are sorted per bucket, and their longest previous factors identify the first occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from queuecast.llm.batches import (
    expand_ranges,
    flatten_text_bytes,
    find_run_boundaries,
    slice_by_size,
    slice_texts_by_bytes,
    rebatch_by_group,
)
from queuecast.llm.repeats.anchors import split_into_fragments
from queuecast.llm.repeats.factors import longest_previous_factors, sort_suffixes
from queuecast.operators.partitions import prepare_for_skew_join, repartition_by_keys
from queuecast.storage.scratch import materialize, temporary

# `variant` is a hash of the text that distinguishes rows with the same id.
POSITION_COLUMNS = ["doc_id", "variant", "start"]
RANGE_SCHEMA = "doc_id long, variant int, start int, suffixes int"
CHUNK_BYTES = 1 << 22
SUFFIXES_PER_BATCH = 1 << 13
MAX_CHARACTER_BYTES = 4


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    max_bucket_size: int = 2048,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also starts earlier in the corpus.

    The corpus is ordered by `doc_id` (nulls first), then by offset within the text. If `keep_first` is false, first
    occurrences are removed too. Texts are compared as UTF-8 bytes; matches may overlap but never cross documents.

    Returns one row per input row with `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, [`start`, `end`))
    and `kept` (the remaining bytes). `kept` may contain partial characters unless `whole_characters` is set, which
    expands the spans so that it can be cast back to a string. Null text is treated as empty and other columns are
    ignored. Rows with the same id and text share a position, so none counts as earlier than another.

    Buckets with more than `max_bucket_size` fragments are split by distinct substring, so no matches are missed.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.hash(content).alias("variant"),
        content.alias("content"),
    )
    candidates = _find_candidate_fragments(texts, length, max_bucket_size)

    deduplicated = candidates.groupBy("anchor", "digest", "suffixes", "crowded").agg(
        *_first_position_and_count(F.lit(1))
    )
    texts_with_ranges = _with_ranges(
        texts,
        deduplicated.select("first.*", "suffixes", "anchor", "crowded", "copies"),
        "inner",
    )
    fragments = texts_with_ranges.select(
        "doc_id", "variant", "content", F.inline("ranges")
    ).withColumn(
        "content",
        F.substring("content", F.col("start") + 1, F.col("suffixes") + length - 1),
    )
    buckets = repartition_by_keys(
        fragments.filter("NOT crowded"), ["anchor"]
    ).sortWithinPartitions("anchor", *POSITION_COLUMNS)
    non_repeats = buckets.mapInArrow(
        partial(_find_non_repeat_ranges, length, keep_first), RANGE_SCHEMA
    ).union(
        _find_non_repeat_ranges_skewed(fragments.filter("crowded"), length, keep_first)
    )

    signed_ranges = candidates.select(
        *non_repeats.columns, F.lit(1).alias("sign")
    ).union(non_repeats.withColumn("sign", F.lit(-1)))
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return _with_ranges(texts, signed_ranges, "left").mapInArrow(
        partial(_remove_repeated_ranges, length, whole_characters), schema
    )


def _find_candidate_fragments(
    texts: DataFrame, length: int, max_bucket_size: int
) -> DataFrame:
    """Materialize the fragments whose anchor occurs more than once."""
    extracted = texts.mapInArrow(
        partial(_extract_fragments, length),
        f"{RANGE_SCHEMA}, anchor long, digest long, echoes boolean",
    )
    with temporary(extracted, "fragments") as fragments:
        counts = fragments.groupBy("anchor").agg(
            F.sum(1 + F.col("echoes").cast("int")).alias("occurrences")
        )
        repeated_anchors = counts.filter("occurrences > 1").select(
            "anchor", (F.col("occurrences") > max_bucket_size).alias("crowded")
        )
        return materialize(
            fragments.drop("echoes").join(
                prepare_for_skew_join(repeated_anchors), "anchor"
            ),
            "suspect-fragments",
        )


def _first_position_and_count(copies: Column) -> tuple[Column, Column]:
    return F.min(F.struct(*POSITION_COLUMNS)).alias("first"), F.sum(copies).alias(
        "copies"
    )


def _with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join each text to its set of `ranges`. Both call sites reuse the same shuffle of the texts."""
    range_struct = F.struct(
        *(name for name in ranges.columns if name not in texts.columns)
    )
    ranges_by_doc = (
        ranges.groupBy("doc_id", "variant")
        .agg(F.collect_set(range_struct))
        .toDF("id", "hashed", "ranges")
    )
    return texts.join(
        ranges_by_doc, F.expr("doc_id <=> id AND variant = hashed"), how
    ).drop("id", "hashed")


def _extract_fragments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["content"], CHUNK_BYTES)
    ):
        content, lengths = flatten_text_bytes(chunk["content"])
        fragments = split_into_fragments(content, lengths, length)
        starts = (lengths.cumsum() - lengths)[fragments.owner] + fragments.start
        byte_slices = map(
            slice, starts.tolist(), (starts + fragments.suffixes + length - 1).tolist()
        )
        digests = np.fromiter(
            map(xxh3_64_intdigest, map(content.tobytes().__getitem__, byte_slices)),
            np.uint64,
        )
        ranges = _build_range_columns(
            chunk, fragments.owner, fragments.start, fragments.suffixes
        )
        yield pa.record_batch(
            dict(
                ranges,
                anchor=fragments.anchor,
                digest=digests.view(np.int64),
                echoes=fragments.echoes,
            )
        )


def _find_non_repeat_ranges(
    length: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of suffixes that are not repeats. Rows must be in corpus order within each bucket."""
    for batch in rebatch_by_group(batches, "anchor"):
        bounds = find_run_boundaries(batch["anchor"].to_numpy())
        for bucket_slice in slice_by_size(
            np.add.reduceat(batch["suffixes"].to_numpy(), bounds[:-1]),
            SUFFIXES_PER_BATCH,
        ):
            chunk = batch[bounds[bucket_slice.start] : bounds[bucket_slice.stop]]
            (content, lengths), counts = (
                flatten_text_bytes(chunk["content"]),
                chunk["suffixes"].to_numpy(),
            )
            row_indices = np.arange(len(chunk)).repeat(counts)
            offsets = lengths.cumsum() - lengths
            starts = expand_ranges(offsets, counts)

            order, lcp = sort_suffixes(content, starts, length)
            is_new = np.empty(len(order), bool)
            is_new[order] = longest_previous_factors(order, lcp, length) < length
            if not keep_first:
                # Reversing the corpus order makes the previous factors find later matches.
                is_new[order] &= longest_previous_factors(-order, lcp, length) < length
                is_new &= chunk["copies"].to_numpy()[row_indices] == 1

            run_bounds = find_run_boundaries(2 * row_indices + is_new)
            run_starts = run_bounds[:-1][is_new[run_bounds[:-1]]]
            run_lengths = np.diff(run_bounds)[is_new[run_bounds[:-1]]]
            starts_in_text = (
                starts[run_starts]
                + (chunk["start"].to_numpy() - offsets)[row_indices[run_starts]]
            )
            yield pa.record_batch(
                _build_range_columns(
                    chunk, row_indices[run_starts], starts_in_text, run_lengths
                )
            )


def _find_non_repeat_ranges_skewed(
    fragments: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """Find non-repeat ranges in buckets too large for one task. A substring's first occurrence is its minimum position."""
    suffixes = fragments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("suffixes") - 1))
    )
    substring_hash = F.xxhash64(F.substring("content", F.col("step") + 1, length))
    occurrences = suffixes.withColumns(
        {"string": substring_hash, "start": F.col("start") + F.col("step")}
    )
    substrings = occurrences.groupBy("anchor", "string").agg(
        *_first_position_and_count(F.col("copies"))
    )
    return substrings.filter((F.col("copies") == 1) | keep_first).select(
        "first.*", F.lit(1).alias("suffixes")
    )


def _remove_repeated_ranges(
    length: int, whole_characters: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove the substring at every candidate suffix that is not in a non-repeat range."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["content"], CHUNK_BYTES)
    ):
        content, lengths = flatten_text_bytes(chunk["content"])
        offsets = np.append(0, lengths.cumsum())
        range_starts, suffix_counts, signs = (
            field.to_numpy() for field in chunk["ranges"].flatten().flatten()
        )
        range_starts = range_starts + offsets[:-1].repeat(
            chunk["ranges"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = _find_covered_intervals(
            range_starts, range_starts + suffix_counts, signs
        )
        ends += length - 1
        if whole_characters:
            starts, ends = _expand_to_utf8_boundaries(starts, ends, content, offsets)

        # Shift each text by its row index so that spans in adjacent texts are not merged.
        row_indices = offsets.searchsorted(starts, "right") - 1
        starts, ends = _find_covered_intervals(
            starts + row_indices, ends + row_indices, np.ones_like(row_indices)
        )
        row_indices = (offsets + np.arange(len(offsets))).searchsorted(
            starts, "right"
        ) - 1
        starts = starts - row_indices
        ends = ends - row_indices

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
        )
        kept_bytes = content[
            (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
        ]
        span_offsets = row_indices.searchsorted(np.arange(len(offsets)))
        kept_offsets = (
            offsets - np.append(0, (ends - starts).cumsum())[span_offsets]
        ).astype(np.int32)
        kept_texts = pa.Array.from_buffers(
            pa.binary(),
            len(chunk),
            [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)],
        )
        flat_spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], ends - offsets[row_indices]],
            ["start", "end"],
        )
        spans = pa.ListArray.from_arrays(span_offsets, flat_spans)
        yield pa.record_batch(
            dict(doc_id=chunk["doc_id"], n_bytes=lengths, spans=spans, kept=kept_texts)
        )


def _expand_to_utf8_boundaries(
    starts: np.ndarray, ends: np.ndarray, content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Expand each interval to UTF-8 character boundaries without crossing into another text."""
    is_continuation = np.append(content >> 6 == 0b10, False)
    is_continuation[offsets] = False
    for _ in range(MAX_CHARACTER_BYTES - 1):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends


def _find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals over which the input intervals have a positive total weight."""
    points, point_indices = np.unique(np.append(starts, ends), return_inverse=True)
    is_covered = np.bincount(point_indices, np.append(weights, -weights)).cumsum() > 0
    boundaries = points[np.diff(is_covered, prepend=False)]
    return boundaries[::2], boundaries[1::2]


def _build_range_columns(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    suffix_counts: np.ndarray,
) -> dict:
    key_columns = {
        name: batch[name].take(row_indices) for name in ("doc_id", "variant")
    }
    return dict(
        key_columns,
        start=starts.astype(np.int32),
        suffixes=suffix_counts.astype(np.int32),
    )
