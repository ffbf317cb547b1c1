"""Discretize feature values into bin indices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from queuecast.models.ensemble import to_feature_matrix
from queuecast.models.trees import get_edge_quantiles, encode
from queuecast.operators.splits import Period

SIGNIFICANT_BITS = 12
DROPPED_BITS = 53 - SIGNIFICANT_BITS
# Count values over this many batches at a time, since most values repeat within a chunk of that size.
BATCHES_PER_COUNT = 8


class BinnedBatch(NamedTuple):
    """A batch from one period: bin indices of shape (features, rows), and labels or residuals with rows on the last axis."""

    period: int
    codes: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, row: Row) -> BinnedBatch:
        """Deserialize a row produced by `bin_examples` into arrays."""
        labels = np.frombuffer(row["labels"])
        return cls(
            row["period"],
            np.frombuffer(row["codes"], np.uint8).reshape(-1, len(labels)),
            labels,
        )

    @classmethod
    def joined(cls, batches: Sequence[tuple]) -> BinnedBatch:
        periods, codes, targets = zip(*batches)
        return cls(
            periods[0], np.concatenate(codes, axis=-1), np.concatenate(targets, axis=-1)
        )


def compute_bin_edges(
    examples: DataFrame, features: Sequence[str], periods: Sequence[Period], bins: int
) -> np.ndarray:
    """Compute bin edges from all rows of each period, with shape (periods, features, bins - 1). Unused edges are infinite.

    Values are rounded down to a few significant bits and counted. This bounds the group size for each feature and,
    unlike a quantile sketch, gives the same result for any partitioning.
    """
    probabilities = get_edge_quantiles(bins)
    group_keys = ["period", "feature"]

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_counts = {}
        while chunk := list(islice(batches, BATCHES_PER_COUNT)):
            for period, rows in _split_by_period(
                pa.Table.from_batches(chunk), len(periods)
            ):
                for feature_idx, name in enumerate(features):
                    key, bits = (period, feature_idx), _leading_bits(
                        to_feature_matrix(rows, [name])[0]
                    )
                    chunk_counts = np.unique(bits, return_counts=True)
                    value_counts[key] = (
                        _merge_value_counts(value_counts[key], chunk_counts)
                        if key in value_counts
                        else chunk_counts
                    )
        for key, (bits, counts) in value_counts.items():
            key_columns = (np.full(len(bits), part) for part in key)
            values = (bits.astype(np.int64) << DROPPED_BITS).view(np.float64)
            yield pa.record_batch(
                [*key_columns, values, counts], [*group_keys, "value", "rows"]
            )

    def select_edges(value_counts: pa.Table) -> pa.Table:
        value_counts = value_counts.sort_by("value")
        edges = np.full(bins - 1, np.inf)
        values = value_counts["value"].to_numpy()
        cumulative_counts = value_counts["rows"].to_numpy().cumsum()
        quantiles = np.unique(
            values[
                cumulative_counts.searchsorted(
                    probabilities * cumulative_counts[-1], "right"
                )
            ]
        )
        selected_edges = values[1:] if len(values) <= bins else quantiles
        edges[: len(selected_edges)] = selected_edges
        return value_counts.select(group_keys)[:1].append_column(
            "edges", pa.array([edges])
        )

    edges_df = (
        _filter_to_periods(examples, features, periods)
        .mapInArrow(count_values, "period long, feature long, value double, rows long")
        .groupBy(*group_keys, "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*group_keys)
        .applyInArrow(select_edges, "period long, feature long, edges array<double>")
    )
    return np.reshape(
        [row["edges"] for row in sorted(edges_df.collect())],
        (len(periods), len(features), -1),
    )


def bin_examples(
    examples: DataFrame,
    features: Sequence[str],
    periods: Sequence[Period],
    edges: np.ndarray,
) -> DataFrame:
    """Bin the examples and pack them into one row of `codes` (bin indices) and `labels` per batch and non-empty `period`.

    Both are binary. Spark serializes rows to Python value by value, so a row per example would cost far more than a pass.
    """

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for period, rows in (
            part for batch in batches for part in _split_by_period(batch, len(periods))
        ):
            codes, labels = shuffle_rows(
                encode(to_feature_matrix(rows, features), edges[period]),
                rows["label"].to_numpy(),
            )
            yield pa.record_batch(
                {
                    "period": [period],
                    "codes": [codes.tobytes()],
                    "labels": [labels.tobytes()],
                }
            )

    filtered_df = _filter_to_periods(
        examples.withColumn("label", F.col("label").cast("double")),
        ["label", *features],
        periods,
    )
    return filtered_df.mapInArrow(
        bin_batches, "period long, codes binary, labels binary"
    )


def shuffle_rows(
    codes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly permute the rows. Adjacent days share bins, and consecutive updates to the same bin stall the CPU."""
    order = np.random.default_rng(0).permutation(len(labels))
    return codes.take(order, axis=1), labels.take(order)


def _leading_bits(values: np.ndarray) -> np.ndarray:
    """Round doubles down and return their sign, exponent and significant bits. Non-finite values map to 0."""
    bits = values.view(np.int64)
    away_from_zero = (bits >> 63) & ((1 << DROPPED_BITS) - 1)
    return ((bits + away_from_zero) >> DROPPED_BITS).astype(np.int32) * np.isfinite(
        values
    )


def _merge_value_counts(
    *value_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (sorted distinct values, counts) pairs by summing the counts for each value."""
    values, counts = map(np.concatenate, zip(*value_counts))
    order = values.argsort(kind="stable")
    distinct, first_indices = np.unique(values.take(order), return_index=True)
    return distinct, np.add.reduceat(counts.take(order), first_indices)


def _filter_to_periods(
    examples: DataFrame, columns: Sequence[str], periods: Sequence[Period]
) -> DataFrame:
    """Filter to examples in any of the periods, selecting `columns` and a membership flag for each period."""
    flags = {f"in_period_{i}": period.holds() for i, period in enumerate(periods)}
    return (
        examples.withColumns(flags).filter(" OR ".join(flags)).select(*columns, *flags)
    )


def _split_by_period(
    batch: pa.RecordBatch | pa.Table, num_periods: int
) -> Iterator[tuple]:
    for period in range(num_periods):
        if len(period_rows := batch.filter(batch[f"in_period_{period}"])):
            yield period, period_rows
